"""Score texts by a word-pair language model with deleted interpolation.

The next word is predicted by a mixture of three estimates: by the word before it, by
frequency alone, and uniformly. The weights of the mixture depend on how often the
word before was seen; expectation-maximisation learns them from counts in which each
event is left out of its own estimate. A word never seen has the uniform estimate only.

The counts of all words and word pairs don't fit one machine. Texts are dealt into
chunks, and hashes into ranges. Each chunk lists the distinct hashes of its words and
pairs in order, each range sums the lists it gets, and each chunk gets back the sums in
the order of its own list, so the hashes travel only once.
"""

from __future__ import annotations

import math
import posixpath
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.words import mix64, small_batches, word_hashes
from blotter.session import job_dir
from blotter.sources.tables import table_path

CHUNK_BYTES = 8 << 20
#: Stands for the end of a text, which also comes before the first word.
END = np.uint64(0x5851F42D4C957F2C)
_PAIR_FACTOR = np.uint64(0xD1342543DE82EF95)
#: Left-out estimates are rounded to this many steps for each factor of two before the weights are learned.
_STEPS = 8
_NEVER = 1023


def interpolation_weights(bucket: np.ndarray, estimates: np.ndarray, n: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The weight of each estimate (rows) in each bucket of contexts (columns).

    ``estimates[i, j]`` is what estimate i gives to the events j, which were seen
    ``n[j]`` times in contexts of ``bucket[j]``.
    """
    weights = np.full((len(estimates), bucket.max(initial=0) + 1), 1 / len(estimates))
    for _ in range(rounds):
        share = weights[:, bucket] * estimates
        share *= n / share.sum(axis=0)
        sums = np.stack([np.bincount(bucket, x, minlength=weights.shape[1]) for x in share]) + 1e-3
        weights = sums / sums.sum(axis=0)
    return weights


def _bucket(context: np.ndarray) -> np.ndarray:
    """Contexts seen about as often (within a factor of two) share a bucket."""
    return np.log2(np.maximum(context, 1)).astype(np.int64)


def _pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers with all their first bytes together, then all second ones; the zeros of small numbers compress well."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes | pa.Buffer, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _events(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys of all tokens and of the pairs they end, and the number of tokens of each text.

    Tokens are words and the end of each text. Words have even keys and pairs odd ones.
    """
    tokens, sizes = [], []
    for batch in small_batches(pa.table({"text": texts}).combine_chunks().to_batches(), 0):
        words, begins = word_hashes(batch.column(0))
        tokens.append(np.insert(words, begins[1:], END))
        sizes.append(np.diff(begins) + 1)
    tokens = np.concatenate(tokens)
    pairs = mix64(np.concatenate([[END], tokens[:-1]]) * _PAIR_FACTOR + tokens)
    return tokens & ~np.uint64(1), pairs | np.uint64(1), np.concatenate(sizes)


def _counted(texts: pa.ChunkedArray, sums: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Training counts of every token, the one before it and their pair, and the tokens of each text."""
    words, pairs, sizes = _events(texts)
    n = np.concatenate([_unpack(x, np.int64) for _, x in sorted(zip(sums.column("range").to_pylist(), sums.column("n").to_pylist()))])
    place = np.unique(np.concatenate([words, pairs]), return_inverse=True)[1]
    of_word, of_pair = n[place[:len(words)]], n[place[len(words):]]
    # The last token of a chunk is an end, as is the one before its first.
    return of_word, np.roll(of_word, 1), of_pair, sizes


def score_texts(docs: DataFrame, held_out: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of every text, learned from rows where ``held_out`` is false.

    Columns: ``id_col``, held_out, n_tokens (words and one end), n_known (tokens that
    occur in training), train_tokens, base_score (words by smoothed frequency
    alone) and score. Words are runs of non-blank characters with A-Z in lower
    case. A null text is empty. Rows with a null id are left out.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.expr(held_out).alias("held_out"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    chunks = max(1, math.ceil((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / CHUNK_BYTES))
    placed = texts.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks)))
    cuts = np.array([(i << 64) // chunks for i in range(1, chunks)], np.uint64)

    def list_events(chunk: tuple, table: pa.Table) -> pa.Table:
        words, pairs, sizes = _events(table.column("text"))
        train = np.repeat(~table.column("held_out").to_numpy(), sizes)
        keys, place = np.unique(np.concatenate([words, pairs]), return_inverse=True)
        n = np.bincount(place, weights=np.concatenate([train, train]), minlength=len(keys)).astype(np.int64)
        ends = np.searchsorted(keys, cuts)
        rows = [(i, _pack(np.diff(k, prepend=np.uint64(0))), _pack(m)) for i, (k, m) in enumerate(zip(np.split(keys, ends), np.split(n, ends))) if len(k)]
        return pa.table({"chunk": np.full(len(rows), chunk[0].as_py()), "range": pa.array([r[0] for r in rows], pa.int64()),
                         "keys": pa.array([r[1] for r in rows], pa.binary()), "n": pa.array([r[2] for r in rows], pa.binary())})

    def add_up(table: pa.Table) -> pa.Table:
        lists = [np.cumsum(_unpack(x.as_buffer(), np.uint64), dtype=np.uint64) for x in table.column("keys")]
        keys, place = np.unique(np.concatenate(lists), return_inverse=True)
        n = np.bincount(place, weights=np.concatenate([_unpack(x.as_buffer(), np.int64) for x in table.column("n")])).astype(np.int64)
        words = n[(keys & np.uint64(1) == 0) & (n > 0)]
        sums = [_pack(x) for x in np.split(n[place], np.cumsum([len(x) for x in lists])[:-1])]
        once = np.arange(len(lists)) == 0
        return pa.table({"chunk": table.column("chunk"), "range": table.column("range"), "n": pa.array(sums, pa.binary()),
                         "tokens": once * words.sum(), "words": once * len(words)})

    path = posixpath.join(job_dir(spark, "ngrams"), uuid.uuid4().hex)
    (placed.select("held_out", "text", "chunk").groupBy("chunk").applyInArrow(list_events, "chunk long, range long, keys binary, n binary")
     .groupBy("range").applyInArrow(add_up, "chunk long, range long, n binary, tokens long, words long")
     .write.parquet(path))
    counts = spark.read.parquet(path)
    total, distinct = (x or 0 for x in counts.agg(F.sum("tokens"), F.sum("words")).first())
    by_chunk = counts.select("chunk", "range", "n").groupBy("chunk")

    def left_out(docs: pa.Table, sums: pa.Table) -> pa.Table:
        *counts, sizes = _counted(docs.column("text"), sums)
        train = np.repeat(~docs.column("held_out").to_numpy(), sizes)
        word, before, pair = (n[train] for n in counts)
        cell = _bucket(before)
        for n, of in ((pair - 1, before - 1), (word - 1, total - 1)):
            steps = np.rint(-_STEPS * np.log2(np.maximum(n, 1) / np.maximum(of, 1))).astype(np.int64)
            cell = cell << 10 | np.where(n > 0, steps, _NEVER)
        cell, n = np.unique(cell, return_counts=True)
        return pa.table({"cell": cell, "n": n})

    # The number of cells grows with the logarithm of the counts only.
    cells = (placed.select("held_out", "text", "chunk").groupBy("chunk").cogroup(by_chunk)
             .applyInArrow(left_out, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
    cell, n = (cells.column(x).to_numpy().astype(np.int64) for x in ("cell", "n"))
    steps = np.stack([cell >> 10 & 1023, cell & 1023])
    estimates = np.where(steps < _NEVER, 2.0 ** (-steps / _STEPS), 0.0)
    weights = interpolation_weights(cell >> 20, np.vstack([estimates, np.full(len(cell), 1 / (distinct + 1))]), n)
    log_base = math.log10(total + 0.1 * (distinct + 1))

    def score(docs: pa.Table, sums: pa.Table) -> pa.Table:
        word, before, pair, sizes = _counted(docs.column("text"), sums)
        by_pair, by_word, uniform = weights[:, _bucket(before)]
        mixed = by_pair * pair / np.maximum(before, 1) + by_word * word / max(total, 1) + uniform / (distinct + 1)
        # After a word never seen, the share of the first estimate goes to the others.
        mixed /= np.where(before > 0, 1.0, by_word + uniform)
        starts = np.cumsum(sizes) - sizes
        sums = [np.add.reduceat(x, starts) for x in (np.log10(word + 0.1) - log_base, np.log10(mixed))]
        return pa.table({
            "id": docs.column("id"), "held_out": docs.column("held_out"), "n_tokens": sizes,
            "n_known": np.add.reduceat((word > 0).astype(np.int64), starts), "train_tokens": np.full(len(sizes), total, np.int64),
            "base_score": sums[0], "score": sums[1]})

    kind = docs.schema[id_col].dataType.simpleString()
    return (placed.select("id", "held_out", "text", "chunk").groupBy("chunk").cogroup(by_chunk)
            .applyInArrow(score, f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
            .withColumnRenamed("id", id_col))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`score_texts` of all documents; one in ten, by a checksum of its id, is held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return score_texts(docs, "crc32(cast(cast(doc_id AS string) AS binary)) % 10 = 0")
