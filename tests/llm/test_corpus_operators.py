"""Corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from blotter.llm import (exact_dedup, fingerprints, language_id, license_scan, mixing, near_dedup,
                         ngram_lm, pieces, url_rules, warc)
from blotter.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, component string"
MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def _texts() -> list[str | None]:
    draw = random.Random(3)
    base = [" ".join(draw.choice(["river", "stone", "Über", "tree", "cloud", "a", "of", "the"]) + str(draw.randrange(9))
                     for _ in range(60)) for _ in range(12)]
    near = [x + " more words" for x in base[:6]] + [x.replace("stone", "rock", 1) for x in base[:6]]
    odd = [None, "", " ", "\n\t", "one", "one two three", "x" * 9000, "ÀB é ▁ 日本", "Released under the MIT License."]
    return base + near + base[:4] + [x.upper() for x in base[:2]] + odd + ["long text " * 3000] * 2


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls in any column, copies, very short and long texts, columns named like internal ones."""
    rows = [(i, x, None if i % 5 == 0 else "en", None if i % 7 == 0 else "a" if i % 3 else "b", None, "x", None)
            for i, x in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def by_id(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def _lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_components(spark):
    edges = [(1, 2), (3, 2), (3, 4), (9, 9), (7, 8), (8, 7), (None, 1)] + [(i, i + 1) for i in range(20, 60)]
    got = connected_components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert {tuple(r) for r in got} == {(2, 1), (3, 1), (4, 1), (8, 7)} | {(i, 20) for i in range(21, 61)}


@pytest.mark.parametrize("block_chars", [7, 4096])
def test_exact_copies(docs, by_id, block_chars):
    groups: dict[str, list[int]] = {}
    for i, x in by_id.items():
        groups.setdefault(_lower(x), []).append(i)
    want = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(x.encode()).hexdigest())
            for x, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_dedup.exact_copies(docs, block_chars=block_chars).collect()} == want


def test_exact_copies_survive_a_hash_clash(docs, monkeypatch):
    strong = exact_dedup.block_key
    monkeypatch.setattr(exact_dedup, "block_key", lambda block, attempt: strong(block, attempt) if attempt else [
        F.lit(1).alias("k0"), F.length(block).alias("k1")])
    assert exact_dedup.exact_copies(docs).where("NOT kept").count() == 4 + 2 + 1 + 1


def test_near_duplicates(docs, by_id):
    sets = {}
    for i, x in by_id.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", _lower(x))
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicate_groups(docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}
    assert sum(i != c for i, c in root.items()) > 10


def test_parity_sketch_never_rules_out_a_link():
    draw = np.random.default_rng(1)
    for n in (5, 80, 3000):
        common = draw.integers(0, 1 << 63, n, dtype=np.uint64)
        other = np.concatenate([common[n // 10:], draw.integers(0, 1 << 63, n // 10, dtype=np.uint64)])
        bits = near_dedup.parity_sketch(common) ^ near_dedup.parity_sketch(other)
        assert sum(int(x).bit_count() if x >= 0 else (int(x) + (1 << 64)).bit_count() for x in bits) <= 2 * (n // 10)


def test_url_rules_reach_equivalent_pages(spark):
    urls = ["http://www.a.net/x", "https://a.net/x.html?utm_source=f", "http://b.example.net/en/1", "http://c.org/1",
            "http://d.org/1", "http://E.org/fr/2", "http://f.org/9", "no address", None, "http://a.net"]
    html = [""] * 3 + ['<link rel="canonical" href="http://a.net/x">', '<link href="http://e.org/fr/2" rel=canonical>',
                       None, '<meta http-equiv="refresh" content="0; url=http://c.org/1">', "", "", ""]
    pages = spark.createDataFrame(list(zip(range(10), urls, html)), "page_id long, url string, html string")
    rules = spark.createDataFrame(url_rules.RULES, "rule string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict)
           for r in url_rules.judge_urls(pages, url_rules.link_edges(pages), rules).collect()}
    assert got == {
        0: ("www.a.net", "/x", "net/", "block"), 1: ("a.net", "/x.html", "net/", "block"),
        2: ("b.example.net", "/en/1", "example.net/en/", "allow"), 3: ("c.org", "/1", None, "block"),
        4: ("d.org", "/1", None, "allow"), 5: ("e.org", "/fr/2", "org/fr/", "allow"), 6: ("f.org", "/9", None, "block"),
        7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("a.net", "", None, "allow")}


def test_url_rules_reach_addresses_that_are_no_pages(spark):
    link = '<link rel="canonical" href="{}">'.format
    rows = [("http://a.com/1", link("http://gone.net/")), ("http://b.com/2", '<meta http-equiv=refresh content="0; url=http://c.org/fr/x">'),
            ("http://example.com/3", link("/de/x")), ("http://example.com/en/4", link("../de/./x?a=1")), ("https://d.com/5", link("//gone.net/y")),
            ("http://example.com/6", link("de/")), ("http://e.com/7", link("mailto:x@gone.net")), ("http://www.net.com/8", link("#top"))]
    pages = spark.createDataFrame([(i, *x) for i, x in enumerate(rows)], "page_id long, url string, html string")
    rules = spark.createDataFrame(url_rules.RULES, "rule string, verdict string")
    got = {r.page_id: r.verdict for r in url_rules.judge_urls(pages, url_rules.link_edges(pages), rules).collect()}
    assert got == {0: "block", 1: "allow", 2: "block", 3: "block", 4: "block", 5: "block", 6: "allow", 7: "allow"}
    edges = {(r.url, r.same_as) for r in url_rules.link_edges(pages).collect()}
    assert ("http://example.com/en/4", "http://example.com/de/x?a=1") in edges and ("https://d.com/5", "https://gone.net/y") in edges


def test_license_scan(spark):
    rows = [(1, "x MIT license, apache License"), (2, "a\nreleased under this mit license today\nb"), (3, None),
            (4, "the general public\nlicense"), (5, "Licensed under CC BY-NC 4.0."), (6, "an apache; a license")]
    got = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for _, r in sorted(got.items())] == [
        (5, 2, 1, 3, "apache,mit", "apache,mit"), (8, 1, 4, 4, "mit", "mit"), (0, 0, None, None, "", ""),
        (4, 1, 1, 1, "gpl", "gpl"), (7, 0, None, None, "", "cc-by-nc"), (4, 0, None, None, "", "")]
    assert got[2].blocks[0].containment == pytest.approx(4 / 5) and got[3].score == 0


def test_license_notices_may_be_wrapped(spark):
    notices = {label: text.split() for label, text in license_scan.TEMPLATES if label in ("mit", "bsd", "mpl")}
    rows = [(label, "word " * 45 + "\n" + " ".join(x[:len(x) // 2]) + "\n * " + " ".join(x[len(x) // 2:]) + "\nword") for label, x in notices.items()]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {r.doc_id: r.labels for r in got} == {x: x for x in notices}
    long = " ".join(f"term{i}" for i in range(150))
    df = spark.createDataFrame([(i, "word " * i + long + " word" * 200) for i in (0, 70, 140)], "doc_id long, text string")
    assert {r.labels for r in license_scan.scan_licenses(df, templates=[("own", long)]).collect()} == {"own"}


def test_fingerprints(docs, by_id):
    got = {r.doc_id: np.frombuffer(r.fingerprint, ">u8") for r in fingerprints.text_fingerprints(docs).collect()}
    assert len(got) == len(by_id)
    assert (got[0] == got[24]).all() and fingerprints.containment(got[0], got[12]) > 0.8
    assert fingerprints.containment(got[0], got[1]) < 0.1


def test_fingerprints_find_short_texts_in_long_ones():
    draw = np.random.default_rng(5)
    whole, half = [], []
    for _ in range(300):
        long, other = (draw.integers(0, 1 << 63, n, dtype=np.uint64) for n in (5000, 30))
        short = long[1000:1030]
        kept = [fingerprints.keep_lowest(fingerprints.shingle_hashes(x, 5)) for x in (long, short, np.concatenate([long[:54], other[:24]]))]
        whole.append(fingerprints.containment(kept[0], kept[1]))
        half.append(fingerprints.containment(kept[0], kept[2]))
    assert np.mean(np.array(whole) < 1) < 0.01
    assert np.mean(half) == pytest.approx(50 / 74, abs=0.03) and np.std(half) < 0.15


def test_texts_compared_by_fingerprint(spark):
    long = " ".join(f"w{i}" for i in range(4000))
    rows = [(1, long, " ".join(long.split()[100:400]), "other words that are in none of them"), (2, None, "", "a"), (3, "A b", "a B", None)]
    got = fingerprints.compare_texts(spark.createDataFrame(rows, "near long, text string, part string, other string"), "text", ["part", "other"])
    assert got.columns == ["near", "text", "part", "other", "near_part", "near_other"]
    one, two, three = sorted(got.collect())
    assert (one.near_part, one.near_other) == (1, 0) and len(one.text) > len(one.part) > 0
    assert (two.text, two.near_part, two.near_other) == ("", 1, 0)
    assert three.text == three.part and (three.near_part, three.near_other) == (1, 0)


def test_languages_use_their_origin(spark):
    words = {"en": "the house and river with other things", "de": "der straße und nicht schöner wälder"}
    train = spark.createDataFrame([(x * 20, k) for k, x in words.items()] + [(None, "en"), ("x", None)], "text string, lang string")
    model = language_id.train_trigrams(train)
    rows = [(i, words[k] * 9, k, f"{k}.org") for i, k in enumerate(["en", "de"] * 20)] + [
        (90, "1234 ...", "en", "en.org"), (91, None, None, None), (92, "a", "de", "de.org")]
    df = spark.createDataFrame(rows, "id long, text string, declared string, host string")
    got = {r.id: r.language for r in language_id.identify_languages(df, model, "id", "text", "declared", "host", ["host"]).collect()}
    assert got == {i: ["en", "de"][i % 2] for i in range(40)} | {90: "und", 91: "und", 92: "de"}


def test_mixture_meets_its_limits(spark):
    rows = [(i, "w " * 10, "large" if i < 800 else "small" if i < 950 else None) for i in range(1000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(df, max_repeats=3.0, block_words=100)
    read = {r.source: (r.n / r.ids, r.w) for r in got.groupBy("source").agg(
        F.count("*").alias("n"), F.countDistinct("doc_id").alias("ids"), F.max("weight").alias("w")).collect()}
    assert got.select("doc_id").distinct().count() == 1000
    assert read["large"][0] == 1 and read[""][0] == pytest.approx(3, abs=0.1) and 1 < read["small"][0] < 3
    words = df.groupBy("source").agg((F.count("*") * 10).alias("words"))
    e = mixing.mixing_exponent(words, min_entropy=0.9)
    q = [x ** e for x in (8000, 1500, 500)]
    assert -sum(x / sum(q) * math.log(x / sum(q)) for x in q) == pytest.approx(0.9, abs=1e-3)


def test_language_model_prefers_what_it_has_read(spark):
    draw = random.Random(1)
    rows = [(i, " ".join(["the " + draw.choice("abcdefgh") * 3 for _ in range(40)])) for i in range(200)] + [(900, None), (901, "zz yy xx")]
    got = {r.doc_id: r for r in ngram_lm.score_texts(
        spark.createDataFrame(rows, "doc_id long, text string"), "doc_id % 10 = 0").collect()}
    assert len(got) == 202 and got[900].n_tokens == 1
    held_out = [r for r in got.values() if r.held_out and r.doc_id < 900]
    assert sum(r.score for r in held_out) > 0.7 * sum(r.base_score for r in held_out)
    assert got[901].score / 4 < got[0].score / 81


def test_language_model_counts_pairs_of_rare_words(spark, monkeypatch):
    monkeypatch.setattr(ngram_lm, "CHUNK_BYTES", 20_000)
    draw = random.Random(2)
    rows = [(i, " ".join(f"a{k} b{k}" for k in draw.choices(range(3000), k=50))) for i in range(1, 1000)]
    rows += [(1000, " ".join(f"a{k} b{k}" for k in range(50))), (2000, " ".join(f"a{k} b{k + 1}" for k in range(50)))]
    got = {r.doc_id: r for r in ngram_lm.score_texts(
        spark.createDataFrame(rows, "doc_id long, text string"), "doc_id >= 1000").collect()}
    assert got[1000].train_tokens == 999 * 101 and got[1000].n_known == got[2000].n_known == 101
    assert got[1000].base_score == pytest.approx(got[2000].base_score, abs=1)
    # Each b is certain after its own a, and one of thousands of words after any other.
    assert got[1000].score > got[2000].score + 50 * 2


@pytest.mark.skipif(not os.path.exists(MODEL), reason="needs TOKENIZER_DIR")
def test_pieces(docs, by_id):
    rows = {r.doc_id: r for r in pieces.encode_texts(docs, MODEL).collect()}
    assert len(rows) == len(by_id) and all(r.lossless for r in rows.values())
    again = {r.doc_id: r.pieces for r in pieces.encode_texts(docs.repartition(7), MODEL).collect()}
    assert again == {i: r.pieces for i, r in rows.items()}
    other = {r.doc_id: r.pieces for r in pieces.encode_texts(docs, MODEL, seed=1).collect()}
    assert other[0] != again[0]
    decoded = pieces.decode_pieces(pieces.encode_texts(docs, MODEL), MODEL).collect()
    assert {r.doc_id: r.decoded for r in decoded} == by_id


def test_archives(spark, tmp_path):
    body = "<p>é\r\n\r\n" + "x" * 200
    rows = [(5, "http://a/", body), (3, None, body), (7, "u\r\nx", "short"), (8, "u", "short"), (9, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_monolithic(warc.warc_records(pages), str(tmp_path / "raw"))
    warc.normalise_archives(spark, str(tmp_path / "raw"), str(tmp_path / "final"))
    got = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "final")).collect()}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        3: ("response", None), 5: ("revisit", 3), 7: ("response", None), 8: ("response", None), 9: ("response", None)}
    for index in (tmp_path / "final").glob("archive=*/kind=index/*.txt"):
        archive = next(index.parent.parent.glob("kind=warc/*.txt")).read_bytes()
        for line in gzip.decompress(index.read_bytes()).decode().splitlines():
            offset, length, name, kind = line.split()
            record = gzip.decompress(archive[int(offset):int(offset) + int(length)]).decode()
            assert f"WARC-Record-ID: {name}\r\n" in record and f"WARC-Type: {kind}\r\n" in record


def test_stages_keep_the_columns_and_take_empty_tables(spark, docs):
    rows = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, "").cache()
        assert rows.columns == docs.columns and rows.count() > 10
        assert stage(spark, docs.limit(0), "").count() == 0
    if os.path.exists(MODEL):
        assert corpus_pipeline.sampled_pieces(spark, docs.limit(0), "").count() == 0


def test_empty_tables(spark, docs):
    empty = docs.limit(0)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert license_scan.scan_licenses(empty).count() == 0
    assert ngram_lm.score_texts(empty, "false").count() == 0
    assert fingerprints.compare_texts(empty, "text", []).count() == 0
    assert url_rules.judge_urls(pages, url_rules.link_edges(pages), spark.createDataFrame(
        url_rules.RULES, "rule string, verdict string")).count() == 0
