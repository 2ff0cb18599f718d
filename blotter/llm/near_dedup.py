"""Groups of near-duplicate documents, found by a multi-index Hamming join.

Each text is a set of word shingles. A signature of ``CHUNKS * CHUNK_VALUES``
MinHash values, cut to 16 bits each, stands for the set; two signatures are as
far apart as the number of values in which they differ. The signature is split
into chunks. If two signatures differ in at most ``CHUNKS * (CHUNK_ERRORS + 1) - 1``
values, then by the pigeonhole principle some chunk differs in at most
``CHUNK_ERRORS``. So each chunk is indexed once for every way to leave out that
many values, and every such pair meets under an equal key. Most pairs farther
apart meet as well: a pair at similarity 0.8 misses all keys about twice in a
million.

Pairs that meet are confirmed on their full shingle sets. Groups of copies are
never expanded into all pairs. Equal sets count as one. First, each text is compared
with the nearest hubs that its keys have drawn; then only pairs that still lie in
different groups are compared, and all of these are.

Before texts are read, a parity sketch rules out pairs that can't be linked. Each
shingle flips one of ``64 * SKETCH_WORDS`` bits, so two sketches differ in no more
bits than there are shingles in only one of the sets. Linked sets have few of
these, so no linked pair is ever ruled out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.components import connected_components
from blotter.llm.words import mix64, shingle_hashes, small_batches, word_hashes
from blotter.session import ensure_checkpoint_dir, releases_shuffles
from blotter.sources.tables import table_path

CHUNKS, CHUNK_VALUES, CHUNK_ERRORS = 10, 5, 1
#: So many hubs are compared with each text before the rest is compared in full.
NEAREST_HUBS = 4

_draw = np.random.Generator(np.random.PCG64(7))
_SEEDS = _draw.integers(0, 1 << 63, CHUNKS * CHUNK_VALUES, dtype=np.uint64)
_ODD = _draw.integers(0, 1 << 63, CHUNKS * CHUNK_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: For each chunk and each way to leave out values: the values that remain.
_KEPT_VALUES = np.array([[c * CHUNK_VALUES + i for i in kept] for c in range(CHUNKS)
                         for kept in combinations(range(CHUNK_VALUES), CHUNK_VALUES - CHUNK_ERRORS)])
SKETCH_WORDS = 16
_SKETCH = [f"sketch{i}" for i in range(SKETCH_WORDS)]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash values of a set of shingle hashes, cut to 16 bits."""
    least = np.full(len(_SEEDS), np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 4096):
        part = (shingles[start:start + 4096, None] ^ _SEEDS) * _ODD
        np.minimum(least, part.min(axis=0), out=least)
    return mix64(least) & np.uint64(0xFFFF)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """For each bit, whether an odd number of shingles falls on it; as 64-bit words."""
    bits = np.bincount(shingles >> np.uint64(64 - (64 * SKETCH_WORDS - 1).bit_length()), minlength=64 * SKETCH_WORDS)
    return np.packbits((bits & 1).astype(bool)).view(np.int64)


def chunk_keys(values: np.ndarray) -> np.ndarray:
    """The index keys of a signature: every chunk with every allowed error left out."""
    places = _KEPT_VALUES
    terms = values[places] * _ODD[places]
    return mix64(terms.sum(axis=1, dtype=np.uint64) + np.arange(len(places), dtype=np.uint64))


def _sign(shingle_words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            words, begins = word_hashes(batch.column(1))
            sizes, digests, sketches, keys = [], [], [], []
            for start, end in zip(begins[:-1], begins[1:]):
                shingles = shingle_hashes(words[start:end], shingle_words)
                sizes.append(len(shingles))
                sketches.append(parity_sketch(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                keys.append(chunk_keys(signature(shingles)).view(np.int64) if len(shingles) else [])
            sketches = np.array(sketches, dtype=np.int64).reshape(-1, SKETCH_WORDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), *(pa.array(column) for column in sketches.T)],
                ["id", "n_shingles", "digest", "keys", *_SKETCH])
    return sign


def _confirm(shingle_words: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2, 3):
            sides = [word_hashes(batch.column(i)) for i in (2, 3)]
            linked = []
            for row in range(batch.num_rows):
                one, two = (shingle_hashes(words[begins[row]:begins[row + 1]], shingle_words)
                            for words, begins in sides)
                shared = len(one) + len(two) - len(np.union1d(one, two))
                linked.append(100 * shared >= percent * (len(one) + len(two) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(
                pa.array(linked, pa.bool_()))
    return confirm


@releases_shuffles
def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per id: ``id_col``, ``n_shingles`` and ``component_id``.

    Documents are linked where the shingles that both have make up at least
    ``percent`` of the shingles that either has; a component holds what links
    connect, and its smallest id names it. Words are runs of non-blank
    characters with A-Z in lower case. A text of fewer than ``shingle_words``
    words is one shingle; one without words, or null, is linked with nothing.
    Rows with a null id are left out, and rows that repeat an id count once.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    kind = docs.schema[id_col].dataType
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("id IS NOT NULL")
    signed = texts.mapInArrow(_sign(shingle_words), T.StructType([
        T.StructField("id", kind), T.StructField("n_shingles", T.LongType()),
        T.StructField("digest", T.BinaryType()), T.StructField("keys", T.ArrayType(T.LongType())),
        *(T.StructField(name, T.LongType()) for name in _SKETCH)])).checkpoint()

    # Equal shingle sets count as one, named by the smallest id.
    classes = signed.where("digest IS NOT NULL").groupBy("digest").agg(F.min("id").alias("first_id"))
    first = signed.join(classes.select(F.col("first_id").alias("id")).distinct(), "id", "left_semi")
    brief = first.select("id", "n_shingles", *_SKETCH)
    keys = first.select("id", F.explode("keys").alias("key"))
    met = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low <> high")
    shared = keys.join(met.select("key"), "key", "left_semi").select("key", "id").checkpoint()

    distance = " + ".join(f"bit_count(x.{name} ^ y.{name})" for name in _SKETCH)
    plausible = (f"100 * least(x.n_shingles, y.n_shingles) >= {percent} * greatest(x.n_shingles, y.n_shingles) "
                 f"AND {100 + percent} * ({distance}) <= {100 - percent} * (x.n_shingles + y.n_shingles)")

    def links(pairs: DataFrame) -> DataFrame:
        both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
                .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
                .select("a", "b", "text_a", "text_b"))
        return both.mapInArrow(_confirm(shingle_words, percent), T.StructType(
            [T.StructField("a", kind), T.StructField("b", kind)])).checkpoint()

    # Every key draws a hub; each text is compared with the nearest of its hubs.
    drawn = shared.withColumn("turn", F.xxhash64("id", "key"))
    hubs = drawn.join(drawn.groupBy("key").agg(F.min("turn").alias("turn")), ["key", "turn"])
    near = (shared.join(hubs.select("key", F.col("id").alias("hub")), "key").where("id <> hub").select("id", "hub").distinct()
            .join(brief.alias("x"), "id").join(brief.withColumnRenamed("id", "hub").alias("y"), "hub").where(plausible)
            .select("id", "hub", F.expr(distance).alias("distance")))
    order = F.row_number().over(Window.partitionBy("id").orderBy("distance", "hub"))
    nearest = near.withColumn("order", order).where(F.col("order") <= NEAREST_HUBS)
    tested = nearest.select(F.greatest("id", "hub").alias("a"), F.least("id", "hub").alias("b")).distinct().checkpoint()
    found = links(tested)
    groups = connected_components(found).withColumnRenamed("node", "id")

    # What still lies in different groups under one key is compared in full. One
    # text of such a pair lies outside the key's largest group.
    members = shared.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    largest = (members.groupBy("key", "component").count()
               .groupBy("key").agg(F.max_by("component", "count").alias("largest")))
    outside = members.join(largest, "key").where("component <> largest").select("key", "id", "component").checkpoint()
    members = members.join(outside.select("key").distinct(), "key", "left_semi").join(brief, "id")
    outside = outside.join(brief, "id")
    rest = (outside.alias("x").join(members.alias("y"), "key").where(f"x.component <> y.component AND {plausible}")
            .select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")).distinct()
            .join(tested, ["a", "b"], "left_anti").checkpoint())
    if not rest.isEmpty():
        groups = connected_components(found.unionByName(links(rest))).withColumnRenamed("node", "id")

    named = classes.join(groups.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        "digest", F.coalesce("component", "first_id").alias("component_id"))
    return (signed.select("id", "n_shingles", "digest").join(named, "digest", "left")
            .groupBy("id").agg(F.max("n_shingles").alias("n_shingles"), F.min("component_id").alias("component_id"))
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, on shingles of four words.

    Columns: doc_id, n_shingles, component_id (the smallest doc_id that links
    reach) and kept, true for the document that names its group.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return near_duplicate_groups(docs, shingle_words=4).withColumn("kept", F.col("doc_id") == F.col("component_id"))
