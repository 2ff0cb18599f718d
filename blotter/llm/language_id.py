"""Language of texts, from the text itself and from what is known about its origin.

A text's likelihood under each language comes from hashed letter trigrams, learned
from labelled texts. It is fused by Bayes' rule with three kinds of evidence: the
language that the markup declares, the suffix of the address, and what the same
host publishes. How far each declaration or suffix can be trusted is estimated from
the rows themselves, by summing text posteriors per value. Host priors are smoothed
down a hierarchy, so a host with few pages leans on its domain, and that on the whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.url_rules import url_host, url_path
from blotter.llm.words import small_batches, text_bytes
from blotter.session import ensure_checkpoint_dir
from blotter.sources.tables import table_path

TRIGRAM_BUCKETS = 1 << 14
UNKNOWN = "und"
_SMOOTHING = 10.0  # texts by which a prior counts in the level below it
_TRIGRAMS_PER_VOTE = 8  # neighbouring trigrams overlap, so each counts for less than one
_ODDS_AGAINST_RANDOM = 20.0  # as a logarithm; a few odd words don't make a text random

# A-Z count as a-z; all that isn't a letter is a space.
_LETTERS = np.full(256, 0x20, np.uint32)
_LETTERS[0x61:0x7B] = np.arange(0x61, 0x7B)
_LETTERS[0x41:0x5B] = np.arange(0x61, 0x7B)
_LETTERS[0x80:] = np.arange(0x80, 0x100)


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every trigram with a letter in its middle, and the text that it is in."""
    data, begins = text_bytes(texts)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    letters = _LETTERS[data]
    code = (letters[:-2] << np.uint32(16)) | (letters[1:-1] << np.uint32(8)) | letters[2:]
    whole = letters[1:-1] != 0x20
    # None of the trigrams reaches over the end of its text.
    ends = begins[1:]
    for back in (1, 2):
        cut = ends - back
        whole[cut[(cut >= 0) & (cut < len(whole))]] = False
    at = np.flatnonzero(whole)
    bucket = (code[at] * np.uint32(2654435761)) >> np.uint32(32 - (TRIGRAM_BUCKETS - 1).bit_length())
    return bucket.astype(np.int64), np.searchsorted(begins, at, side="right") - 1


def _padded(text_col: str) -> Column:
    """The text between spaces, so that a single letter is the middle of a trigram."""
    return F.concat(F.lit(" "), F.col(text_col).cast("string"), F.lit(" "))


def train_trigrams(docs: DataFrame, text_col: str = "text", label_col: str = "lang") -> dict[str, np.ndarray]:
    """For each label, the logarithm of every trigram's probability; learned from all labelled rows.

    The result holds ``TRIGRAM_BUCKETS`` numbers for each language, whatever the
    number of rows. Rows without a label or text teach nothing.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in small_batches(batches, 0):
            buckets, owner = _trigrams(batch.column(0))
            labels = batch.column(1).dictionary_encode()
            of = labels.indices.to_numpy()[owner]
            for i, label in enumerate(labels.dictionary.to_pylist()):
                total.setdefault(label, np.zeros(TRIGRAM_BUCKETS, np.int64))[:] += np.bincount(
                    buckets[of == i], minlength=TRIGRAM_BUCKETS)
        for label, counts in total.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])], ["label", "bucket", "n"])

    labelled = docs.select(_padded(text_col).alias("text"), F.col(label_col).cast("string").alias("label"))
    rows = (labelled.where("text IS NOT NULL AND label IS NOT NULL").mapInArrow(count, "label string, bucket long, n long")
            .groupBy("label", "bucket").agg(F.sum("n").alias("n")).collect())
    model = {label: np.full(TRIGRAM_BUCKETS, 0.1) for label in sorted({r.label for r in rows})}
    for r in rows:
        model[r.label][r.bucket] += r.n
    return {label: np.log(counts / counts.sum()) for label, counts in model.items()}


def _shares(names: list[str], column: str = "") -> list[str]:
    return [f"{column}{i}" for i in range(len(names))]


def identify_languages(rows: DataFrame, model: dict[str, np.ndarray], id_col: str, text_col: str,
                       declared_col: str, suffix_col: str, host_cols: list[str]) -> DataFrame:
    """The language of every row: ``id_col``, language, confidence, text_language and n_trigrams.

    ``host_cols`` go from the widest level to the narrowest. ``text_language`` is what
    the text alone says; it is ``und`` if the text has no letters, or if random
    letters explain it far better than any language. Such a row is ``und`` as a whole,
    whatever its origin says. Nulls count as a value of their own. Rows with a
    null id are left out, and rows that repeat an id count once.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    languages = sorted(model)
    if not languages:
        languages, model = [UNKNOWN], {UNKNOWN: np.full(TRIGRAM_BUCKETS, -np.log(TRIGRAM_BUCKETS))}
    table = np.stack([model[x] for x in languages])
    log_p, post = _shares(languages, "log_p"), _shares(languages, "post")
    known = {"declared": declared_col, "suffix": suffix_col} | {f"host{i}": name for i, name in enumerate(host_cols)}
    names = ["id", *known, "n_trigrams", "text_language", *log_p]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, len(known) + 1):
            buckets, owner = _trigrams(batch.column(batch.num_columns - 1))
            n = np.bincount(owner, minlength=batch.num_rows)
            sums = np.stack([np.bincount(owner, weights=x[buckets], minlength=batch.num_rows) for x in table])
            best = sums.argmax(axis=0)
            random = (n == 0) | (sums.max(axis=0) < -np.log(TRIGRAM_BUCKETS) * n - _ODDS_AGAINST_RANDOM)
            found = [UNKNOWN if r else languages[i] for i, r in zip(best, random)]
            sums = (sums - sums.max(axis=0)) / _TRIGRAMS_PER_VOTE
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(n), pa.array(found, pa.string()), *(pa.array(x) for x in sums)], names)

    picked = rows.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(k) for k, c in known.items()),
        _padded(text_col).alias("text"))
    scored = picked.mapInArrow(score, T.StructType(
        [picked.schema["id"], *(T.StructField(k, T.StringType()) for k in known),
         T.StructField("n_trigrams", T.LongType()), T.StructField("text_language", T.StringType()),
         *(T.StructField(k, T.DoubleType()) for k in log_p)]))
    scale = sum((F.exp(x) for x in log_p[1:]), F.exp(log_p[0]))
    scored = scored.withColumns({p: F.when(F.col("text_language") == UNKNOWN, 0.0).otherwise(F.exp(x) / scale)
                                 for p, x in zip(post, log_p)}).checkpoint()

    votes = [F.sum(p).alias(p) for p in post]
    overall = scored.agg(*votes).first()
    overall = np.array([overall[i] or 0.0 for i in range(len(post))]) + 1.0
    fused = scored

    # How often each value comes with a language: P(value | language).
    for column in ("declared", "suffix"):
        values = scored.groupBy(column).agg(*votes)
        values = values.select(column, *(F.log((F.col(p) + 0.1) / float(t)).alias(f"{column}_{p}")
                                         for p, t in zip(post, overall)))
        fused = fused.join(values, column)

    # Host priors, each level smoothed by the one above it.
    prior = None
    for i in range(len(host_cols)):
        levels = [f"host{j}" for j in range(i + 1)]
        counts = scored.groupBy(*levels).agg(*votes)
        if prior is None:
            above = [F.lit(float(x)) for x in overall / overall.sum()]
        else:
            counts, above = counts.join(prior, levels[:-1]), [F.col(f"prior_{p}") for p in post]
        total = sum((F.col(p) for p in post[1:]), F.col(post[0])) + _SMOOTHING
        prior = counts.select(*levels, *(((F.col(p) + _SMOOTHING * a) / total).alias(f"prior_{p}") for p, a in zip(post, above)))
    if prior is not None:
        fused = fused.join(prior, levels)

    evidence = [F.col(x) + F.col(f"declared_{p}") + F.col(f"suffix_{p}") + (F.log(f"prior_{p}") if host_cols else F.lit(0.0))
                for x, p in zip(log_p, post)]
    ranked = F.array_max(F.array(*(F.struct(e.alias("log_odds"), F.lit(name).alias("language"))
                                   for e, name in zip(evidence, languages))))
    fused = fused.withColumn("best", ranked)
    total = sum((F.exp(e - F.col("best.log_odds")) for e in evidence[1:]), F.exp(evidence[0] - F.col("best.log_odds")))
    unknown = F.col("text_language") == UNKNOWN
    return fused.select(
        F.col("id").alias(id_col), F.when(unknown, UNKNOWN).otherwise(F.col("best.language")).alias("language"),
        F.when(unknown, 0.0).otherwise(1 / total).alias("confidence"), "text_language", "n_trigrams").dropDuplicates([id_col])


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every page, by its text, ``lang`` attribute, address and host.

    The trigrams are learned from the labelled documents.
    """
    model = train_trigrams(spark.read.parquet(table_path(tables_dir, "documents")))
    url, html = F.col("url"), F.col("html")
    host = url_host(url)
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select(
        "page_id", F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<[^>]*>|&\w+;", " ").alias("text"),
        F.regexp_extract(html, r"""(?i)<html\b[^>]*\blang\s*=\s*["']?([a-z]+)""", 1).alias("declared"),
        F.concat_ws("/", F.regexp_extract(host, r"([^.]*)$", 1),
                    F.regexp_extract(url_path(url), r"^/([a-z]{2})(?:/|$)", 1)).alias("suffix"),
        F.regexp_extract(host, r"([^.]*\.[^.]*)$", 1).alias("domain"), host.alias("host"))
    return identify_languages(pages, model, "page_id", "text", "declared", "suffix", ["domain", "host"])
