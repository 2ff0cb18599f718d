"""Which license short and standard notices name."""

from __future__ import annotations

import re

from blotter.llm import license_scan

NOTICES = {
    "released under the Apache license": "apache",
    "Released under the terms of the BSD license": "bsd",
    "Licensed under CC BY 4.0": "cc-by",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "Licensed under CC BY-SA 4.0.": "cc-by-sa",
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
    "This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License.": "cc-by-sa",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc",
    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": "cc-by-nc",
    "released under the label, which holds the license": "",
    "the mit is released, under a license": "",
    "You can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
}


def test_labels(spark):
    rows = [(i, text, None, "x") for i, text in enumerate(NOTICES)] + [(99, "word " * 50_000 + "\nReleased under the MIT License.", None, "x")]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string, marks string, blocks string")
    got = sorted((r.doc_id, r.labels) for r in license_scan.scan_licenses(docs).collect())
    assert got == sorted([*enumerate(NOTICES.values()), (99, "mit")] * 2)


def test_base_columns_against_brute_force(spark, odd):
    docs = spark.read.parquet(odd + "/documents.parquet")
    phrases = {tuple(phrase.split()): label for phrase, label in license_scan.PHRASES.items()}
    want = {}
    for r in docs.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), r.text or ""))
        found = [(i, label) for i in range(len(words)) for phrase, label in phrases.items() if tuple(words[i:i + len(phrase)]) == phrase]
        places = [i for i, _ in found]
        want[r.doc_id] = (len(words), len(found), min(places, default=None), max(places, default=None),
                          ",".join(sorted({label for _, label in found})))
    got = license_scan.document_licenses(spark, odd).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in got} == want
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1 for r in got)
