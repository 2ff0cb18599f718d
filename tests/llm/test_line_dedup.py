"""Dropping shared lines, against a brute-force version."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from blotter.llm import line_dedup, skew

SCHEMA = "doc_id long, text string, id string, mark string, at string, lines string, dropped string"


def _key(line: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))


def shared_lines_dropped(texts: dict[int, str | None], min_chars: int = 10, min_docs: int = 2) -> dict[int, tuple]:
    """For each id the number of lines, of dropped lines, and the text that stays."""
    holders: dict[str, set[int]] = {}
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders.setdefault(_key(line), set()).add(i)
    out = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(_key(x)) < min_chars or len(holders[_key(x)]) < min_docs
                or min(holders[_key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


# Made up for the test.
TEXTS = [None, "", "\n", "\n\n", "Shared line one\nown line of two", "own line\n  SHARED line ONE\t\r\nend\n",
         "shared line one", "shared line one\nshared line one\n\nshared line one", "ÄÖÜ äöü ÀÉ\nx", "äöü äöü ÀÉ\nx",
         "ÄÖÜ äöü ÀÉ", " shared line one", "nine char\nnine char", "nine char", "ten chars.\nten chars.", "ten chars.",
         "日本語日本語日本語日\r\n", "日本語日本語日本語日", "𝒳𝒳𝒳𝒳𝒳", "𝒳𝒳𝒳𝒳𝒳", "common line here\n" * 5000 + "last", "common line here"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None, "x", "y", None, "z") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.mark.parametrize("most, min_docs", [(10_000, 2), (2, 2), (10_000, 3)])
def test_shared_lines(docs, monkeypatch, most, min_docs):
    monkeypatch.setattr(skew.join_by_demand, "__defaults__", ("inner", most))
    got = {r.doc_id: tuple(r)[1:] for r in line_dedup.drop_shared_lines(docs, min_docs=min_docs).collect()}
    assert got == shared_lines_dropped(dict(enumerate(TEXTS)), min_docs=min_docs)


def test_repeated_and_null_ids(spark):
    rows = [(1, "a shared line\nmine"), (1, "a shared line\nmine"), (2, "a shared line\nb"), (2, "c\na shared line"),
            (None, "a shared line"), (None, None)]
    got = sorted(line_dedup.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect(), key=str)
    assert sorted((tuple(r) for r in got), key=str) == sorted([
        (1, 2, 0, "a shared line\nmine"), (1, 2, 0, "a shared line\nmine"), (2, 2, 1, "b"), (2, 2, 1, "c"),
        (None, 1, 0, "a shared line"), (None, 1, 0, "")], key=str)


def test_empty_table(docs):
    assert line_dedup.drop_shared_lines(docs.where("false")).count() == 0


def test_all_documents(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(odd + "/documents.parquet").collect()}
    got = {r.doc_id: tuple(r)[1:] for r in line_dedup.documents_without_shared_lines(spark, odd).collect()}
    want = shared_lines_dropped(texts)
    assert got == {i: (n, k, hashlib.sha256(text.encode()).hexdigest()) for i, (n, k, text) in want.items()}
    assert any(k for _, k, _ in want.values())
