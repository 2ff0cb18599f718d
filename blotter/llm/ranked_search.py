"""Ranked keyword search over an inverted index, by Block-Max MaxScore.

:func:`build_index` cuts the documents into shards that fit in a task. Each shard
holds, for every term, the documents that contain it, packed in blocks of
``BLOCK`` postings. A block states the largest count of the term and the shortest
document in it. These bound every score in the block, whatever the size of the
collection, so shards of new documents can be added to an index.

:func:`search` reads only the blocks of the terms in the queries. In each shard
it orders the terms of a query by the largest score each can add. The terms whose
bounds together stay below the worst of the best scores so far can't bring in a
new document: only the other, essential, lists are read in full. The bounds of
the blocks then rule out most candidates before a block of the remaining lists is
unpacked. A task carries its best scores from shard to shard, and Spark merges
those of all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.words import ALPHANUMERIC, small_batches, word_hashes
from blotter.session import ensure_checkpoint_dir
from blotter.sources.tables import table_path

BLOCK = 128
#: A shard holds this much text or one longer text, and no more documents than two bytes can number.
SHARD_BYTES, SHARD_DOCS = 8 << 20, 1 << 16
#: Queries are answered in groups of this size, which bounds what workers hold of them.
QUERIES_AT_ONCE = 1000
#: A score has the weight of a term in thousandths and 6 digits of its saturated count.
SCALE, SATURATION_TENTHS, LENGTH_PERCENT = 1_000_000_000, 8, 90

INDEX_SCHEMA = T.StructType([
    T.StructField("shard", T.LongType()),
    T.StructField("term", T.LongType()),        # hash of the term; null in the row that lists the shard's documents
    T.StructField("block", T.IntegerType()),
    T.StructField("first", T.IntegerType()),    # numbers of the first and last document, within the shard
    T.StructField("last", T.IntegerType()),
    T.StructField("rows", T.LongType()),        # postings; in the documents' row: documents with a term
    T.StructField("most", T.LongType()),        # largest count of the term; in the documents' row: all terms
    T.StructField("shortest", T.LongType()),    # fewest terms in one of the block's documents
    T.StructField("packed", T.BinaryType()),
])


def _pack(docs: np.ndarray, counts: np.ndarray, starts: np.ndarray, first: np.ndarray, wide: np.ndarray,
          large: np.ndarray) -> pa.Array:
    """All blocks as binary values: document numbers above the first, then counts.

    A number takes 2 bytes in ``wide`` blocks, else 1; a count takes 4 in ``large`` blocks, else 1.
    """
    sizes = np.diff(np.append(starts, len(docs)))
    doc_bytes, count_bytes = np.where(wide, 2, 1), np.where(large, 4, 1)
    begins = np.concatenate([[0], np.cumsum(sizes * (doc_bytes + count_bytes))])
    block = np.repeat(np.arange(len(starts)), sizes)
    place = np.arange(len(docs)) - starts[block]
    data = np.zeros(begins[-1], np.uint8)
    for values, width, begin in ((docs - first[block], doc_bytes, begins[:-1]),
                                 (counts, count_bytes, begins[:-1] + sizes * doc_bytes)):
        at, widths = begin[block] + place * width[block], width[block]
        for byte in range(int(width.max(initial=0))):
            there = widths > byte
            data[at[there] + byte] = (values[there] >> (8 * byte)) & 255
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(begins.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def _unpack(packed: bytes, rows: int, first: int, last: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    width = 2 if last - first > 255 else 1
    docs = np.frombuffer(packed, f"<u{width}", rows).astype(np.int64) + first
    return docs, np.frombuffer(packed, "<u4" if most > 255 else "u1", rows, rows * width).astype(np.int64)


def _index_shard(shard: int, ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    words, begins = word_hashes(texts, ALPHANUMERIC)
    lengths = np.diff(begins)
    order = np.argsort(words, kind="stable")     # documents stay in order within a term
    terms, docs = words[order], np.repeat(np.arange(len(ids)), lengths)[order]
    new_term = np.ones(len(terms), bool)
    new_term[1:] = terms[1:] != terms[:-1]
    new = new_term.copy()
    new[1:] |= docs[1:] != docs[:-1]
    postings = np.flatnonzero(new)
    counts = np.diff(np.append(postings, len(terms)))
    terms, docs, new_term = terms[postings], docs[postings], new_term[postings]
    # A block begins with each term and after every BLOCK postings of it.
    place = np.arange(len(terms)) - np.maximum.accumulate(np.where(new_term, np.arange(len(terms)), 0))
    starts = np.flatnonzero(place % BLOCK == 0)
    ends = np.append(starts[1:], len(terms))
    if len(starts):
        most, shortest = np.maximum.reduceat(counts, starts), np.minimum.reduceat(lengths[docs], starts)
    else:
        most = shortest = np.zeros(0, np.int64)
    first, last = docs[starts], docs[ends - 1] if len(starts) else docs
    packed = _pack(docs, counts, starts, first, last - first > 255, most > 255)
    listed = pa.array([np.concatenate([ids.cast(pa.int64()).to_numpy(zero_copy_only=False), lengths])
                       .astype("<i8").tobytes()], pa.binary())

    def column(values: np.ndarray, kind: pa.DataType, of_documents: int | None) -> pa.Array:
        return pa.concat_arrays([pa.array([of_documents], kind), pa.array(values, kind)])

    return pa.RecordBatch.from_arrays([
        column(np.full(len(starts), shard), pa.int64(), shard),
        column(terms[starts].view(np.int64), pa.int64(), None),
        column(place[starts] // BLOCK, pa.int32(), 0),
        column(first, pa.int32(), 0), column(last, pa.int32(), len(ids) - 1),
        column(ends - starts, pa.int64(), int((lengths > 0).sum())),
        column(most, pa.int64(), int(lengths.sum())),
        column(shortest, pa.int64(), 0),
        pa.concat_arrays([listed, packed])], INDEX_SCHEMA.names)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index of all whole texts, with the columns of ``INDEX_SCHEMA``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z in
    lower case. ``id_col`` must be an integer. Rows with a null id are left out;
    null texts have no terms. Rows that repeat an id are documents of their own.
    """
    rows = (docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
            .where("id IS NOT NULL"))
    rows = rows.withColumn("part", F.spark_partition_id())

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in small_batches(batches, 1, most_bytes=SHARD_BYTES):
            for start in range(0, batch.num_rows, SHARD_DOCS):
                ids, texts, part = batch.slice(start, SHARD_DOCS).columns
                yield _index_shard((part[0].as_py() << 32) + number, ids, texts)
                number += 1

    return rows.mapInArrow(index, INDEX_SCHEMA)


class _Query(NamedTuple):
    item: object
    terms: list[int]
    weights: list[int]


class _Shard:
    """The documents of one shard and its blocks of the terms that queries ask for."""

    def __init__(self, rows: pa.Table, length_scale: tuple[int, int]):
        rows = rows.sort_by([("term", "ascending"), ("block", "ascending")])   # null comes last
        listed = np.frombuffer(rows["packed"][-1].as_py(), "<i8")
        self.ids, lengths = listed[:len(listed) // 2], listed[len(listed) // 2:]
        self.scale = length_scale
        self.norms = self._norm(lengths)
        rows = rows.slice(0, rows.num_rows - 1)
        self.first, self.last, self.rows, self.most, shortest = (
            rows[name].to_numpy() for name in ("first", "last", "rows", "most", "shortest"))
        self.packed = rows["packed"]
        self.bounds = SCALE * self.most // (1000 * self.most + SATURATION_TENTHS * self._norm(shortest))
        terms = rows["term"].to_numpy()
        starts = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])) if len(terms) else np.zeros(0, int)
        ends = np.append(starts[1:], len(terms))
        tops = np.maximum.reduceat(self.bounds, starts) if len(starts) else starts
        self.lists = {int(terms[s]): (int(s), int(e), int(top)) for s, e, top in zip(starts, ends, tops)}
        self._read: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _norm(self, lengths: np.ndarray) -> np.ndarray:
        n_docs, n_terms = self.scale
        return 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths.astype(np.int64) * n_docs // max(n_terms, 1)

    def postings(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block and the saturated count of the term in each."""
        found = self._read.get(block)
        if found is None:
            docs, counts = _unpack(self.packed[block].as_py(), int(self.rows[block]), int(self.first[block]),
                                   int(self.last[block]), int(self.most[block]))
            found = self._read[block] = docs, SCALE * counts // (1000 * counts + SATURATION_TENTHS * self.norms[docs])
        return found

    def best(self, query: _Query, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents, or of more; those below ``least`` may be missing."""
        lists = sorted((weight * self.lists[term][2], weight, *self.lists[term][:2])
                       for term, weight in zip(query.terms, query.weights) if weight and term in self.lists)
        below = np.cumsum([0] + [bound for bound, *_ in lists])    # what the lists before each one can add
        essential = int(np.searchsorted(below[1:], max(least, 1), side="left"))
        scores = np.zeros(len(self.ids), np.int64)
        for _, weight, start, end in lists[essential:]:
            for block in range(start, end):
                docs, values = self.postings(block)
                scores[docs] += weight * values
        found = np.flatnonzero(scores)
        for i in range(essential - 1, -1, -1):
            bound, weight, start, end = lists[i]
            if len(found) > k:
                least = max(least, int(np.partition(scores[found], -k)[-k]))
            found = found[scores[found] + below[i + 1] >= least]
            block = start + np.searchsorted(self.last[start:end], found)
            inside = block < end
            inside[inside] = self.first[block[inside]] <= found[inside]
            most = np.where(inside, weight * self.bounds[np.minimum(block, end - 1)], 0)
            alive = scores[found] + most + below[i] >= least
            found = found[alive]
            for one in np.unique(block[alive & inside]):
                docs, values = self.postings(int(one))
                scores[docs] += weight * values
        found = found[scores[found] >= max(least, 1)]
        if len(found) > k:
            found = found[scores[found] >= np.partition(scores[found], -k)[-k]]
        return self.ids[found], scores[found]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one shard after the other, from batches sorted by shard."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        shard = batch.column(0).to_numpy()
        cuts = np.flatnonzero(shard[1:] != shard[:-1]) + 1
        for start, end in zip([0, *cuts], [*cuts, len(shard)]):
            if held and held[0].column(0)[0].as_py() != shard[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _search(queries: list[_Query], length_scale: tuple[int, int], k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for rows in _shards(batches):
            shard = _Shard(rows, length_scale)
            for i, query in enumerate(queries):
                ids, scores = best[i]
                more = shard.best(query, k, int(scores[-1]) if len(ids) == k else 1)
                if len(more[0]):
                    ids, scores = np.append(ids, more[0]), np.append(scores, more[1])
                    order = np.lexsort([ids, -scores])[:k]
                    best[i] = ids[order], scores[order]
        for i, (ids, scores) in enumerate(best):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), i)), pa.array(ids), pa.array(scores)],
                                                 ["query", "id", "score"])
    return search


def search(index: DataFrame, queries: DataFrame, id_col: str = "item_id", text_col: str = "text", k: int = 10) -> DataFrame:
    """The ``k`` best documents of the index for each query: ``id_col``, rank, doc_id and score.

    A document scores, for every distinct term of the query, the term's weight
    times its saturated count, both in whole numbers: rare terms weigh more, and
    long documents need more occurrences. Documents without a weighty term are
    left out, and equal scores rank by ascending doc_id. Texts under one query id
    are one query; a null id is an id of its own, and queries without terms have
    no rows. ``index`` is read twice for every ``QUERIES_AT_ONCE`` queries, so it
    should be stored.
    """
    spark = index.sparkSession
    about = index.where("term IS NULL").agg(F.sum("rows"), F.sum("most")).first()
    n_docs, n_terms = about[0] or 0, about[1] or 0
    kind = queries.schema[id_col].dataType
    asked = queries.select(F.col(id_col).alias("item"), F.col(text_col).cast("string").alias("text")).distinct()
    n_groups = -(-asked.select("item").distinct().count() // QUERIES_AT_ONCE)
    # Groups come from a hash, so that no order of all queries is needed.
    asked = asked.withColumn("group", F.pmod(F.xxhash64("item"), F.lit(max(n_groups, 1)))).cache()
    found = None
    for group in range(max(n_groups, 1)):
        terms: dict[object, set[int]] = {}
        for item, text in asked.where(F.col("group") == group).select("item", "text").toLocalIterator():
            words = word_hashes(pa.array([text], pa.string()), ALPHANUMERIC)[0]
            terms.setdefault(item, set()).update(words.view(np.int64).tolist())
        wanted = spark.createDataFrame([(term,) for term in sorted(set().union(*terms.values()))], "term long")
        blocks = index.join(F.broadcast(wanted), "term", "left_semi")
        held = {r.term: r.n for r in blocks.groupBy("term").agg(F.sum("rows").alias("n")).toLocalIterator()}
        weights = {term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for term, n in held.items()}
        asked_for = [_Query(item, [t for t in words if t in weights], [weights[t] for t in words if t in weights])
                     for item, words in terms.items()]
        rows = (blocks.select(index.columns).unionByName(index.where("term IS NULL"))
                .repartition("shard").sortWithinPartitions("shard"))
        best = rows.mapInArrow(_search(asked_for, (n_docs, n_terms), k), "query long, id long, score long")
        names = spark.createDataFrame([(i, query.item) for i, query in enumerate(asked_for)], T.StructType(
            [T.StructField("query", T.LongType()), T.StructField(id_col, kind)]))
        order = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
        ranked = (best.withColumn("rank", order).where(F.col("rank") <= k).join(F.broadcast(names), "query")
                  .select(id_col, "rank", F.col("id").alias("doc_id"), "score"))
        found = ranked if found is None else found.unionByName(ranked)
    asked.unpersist()
    return found


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 documents that fit each benchmark item best: item_id, rank, doc_id and score."""
    ensure_checkpoint_dir(spark)
    index = build_index(spark.read.parquet(table_path(tables_dir, "documents"))).checkpoint()
    return search(index, spark.read.parquet(table_path(tables_dir, "benchmark")))
