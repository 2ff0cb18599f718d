"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from blotter.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def ranked_by_brute_force(docs: list[tuple], queries: list[tuple], k: int = 10) -> set[tuple]:
    """(query id, rank, document id, score) for rows (id, text)."""
    counts = [(i, Counter(_terms(text))) for i, text in docs]
    n_docs = sum(1 for _, c in counts if c)
    n_terms = sum(sum(c.values()) for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    out = set()
    for item, text in queries:
        scores = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in set(_terms(text)) if c[t])
            scores += [(-score, i)] if score > 0 else []
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: odd ones, copies, a very long one, and words of very unequal frequency."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Über", "日本", "ÀB"]
    texts = [" ".join(words[min(int(draw.expovariate(0.03)), 302)] for _ in range(draw.randrange(1, 90))) for _ in range(900)]
    texts += [None, "", "\n", "w1 " * 70_000 + "w2", "W250-w250_w251", "日本 Über"] + texts[:30]
    return [(i * 7 - 50, text) for i, text in enumerate(texts)]


QUERIES = [(1, "w0 w1 w2 w3 w250 w251"), (2, None), (3, ""), (4, "nothing here"), (5, "w0"), (None, "日本, über Über ÀB"),
           (7, " ".join(f"w{i}" for i in range(290))), (8, "W17 w90 w90 w130")]


@pytest.mark.parametrize("shard_docs, queries_at_once", [(1 << 16, 1000), (37, 3)])
def test_best_documents(spark, rows, monkeypatch, shard_docs, queries_at_once):
    monkeypatch.setattr(ranked_search, "SHARD_DOCS", shard_docs)
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", queries_at_once)
    docs = spark.createDataFrame([(*r, "x", None) for r in rows], "doc_id long, text string, shard string, part string").repartition(3)
    queries = spark.createDataFrame(QUERIES, "item_id int, text string")
    got = ranked_search.search(ranked_search.build_index(docs).cache(), queries).collect()
    assert {tuple(r) for r in got} == ranked_by_brute_force(rows, QUERIES)
    assert len(got) == len({(r.item_id, r.rank) for r in got})


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    index = ranked_search.build_index(docs)
    assert ranked_search.search(index, queries).count() == 1
    assert ranked_search.search(index, queries.where("false")).count() == 0
    assert ranked_search.search(ranked_search.build_index(docs.where("false")), queries).count() == 0


@pytest.mark.parametrize("table", ["odd", "sf001"])
def test_all_documents(spark, request, table):
    folder = request.getfixturevalue(table)
    docs, queries = ([tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()]
                     for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert {tuple(r) for r in ranked_search.best_documents(spark, folder).collect()} == ranked_by_brute_force(docs, queries)


def test_blocks_that_cannot_win_stay_packed():
    """With a high score to beat, most blocks of frequent terms are never read."""
    docs = [(i, f"common{'' if i % 50 else ' rare'} filler{i}") for i in range(5000)]
    shard = pa.Table.from_batches([ranked_search._index_shard(0, pa.array([i for i, _ in docs]), pa.array([t for _, t in docs]))])
    shard = ranked_search._Shard(shard, (5000, 10_100))
    common, rare = (int(ranked_search.word_hashes(pa.array([w]), ranked_search.ALPHANUMERIC)[0].view("int64")[0])
                    for w in ("common", "rare"))
    query = ranked_search._Query(0, [common, rare], [1, 4000])
    first = shard.best(query, 3, 1)
    shard._read.clear()
    again = shard.best(query, 3, int(first[1].min()))
    assert sorted(again[0]) == sorted(first[0]) and len(shard._read) < 45
