"""Exact duplicates, found by giving every text one integer name.

Texts are cut into blocks of fixed size. Equal blocks get equal integer names
and different blocks different ones; then adjacent names are paired, the pairs
are named in the same way, and so on until one name is left for each text. Two
texts are equal exactly if they have the same name after the same number of
rounds. A round moves half as many small rows as the one before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.text_columns import ascii_lower
from blotter.session import ensure_checkpoint_dir
from blotter.sources.tables import table_path

BLOCK_CHARS = 4096
_BUCKETS = 4096


def block_key(block: Column, attempt: int) -> list[Column]:
    """Two hashes that stand for a block when it is sorted; each attempt has its own."""
    return [F.xxhash64(F.lit(2 * attempt + i), block).alias(f"k{i}") for i in (0, 1)]


def integer_names(keys: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``name``, an integer of its own for each distinct row of ``keys``.

    Rows are dealt into buckets by hash, sorted there and numbered, so that the
    names don't depend on how the input was partitioned.
    """
    bucket = F.pmod(F.xxhash64(*columns), F.lit(_BUCKETS))
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy(*columns))
    return keys.withColumn("bucket", bucket).withColumn("name", rank * F.lit(_BUCKETS) + F.col("bucket")).drop("bucket")


def _named_blocks(texts: DataFrame, block_chars: int) -> DataFrame:
    """Columns id, text_sha256, n (blocks of the text), i (place) and name.

    Blocks are sorted and joined by a pair of hashes, not by their text. The
    text is read once more to prove that no two different blocks have the same
    pair; should it ever happen, all blocks get new hashes.
    """
    blocks = texts.select("id", F.sha2("text", 256).alias("text_sha256"),
                          F.regexp_extract_all("text", F.lit(f"(?s)^$|.{{1,{block_chars}}}"), 0).alias("blocks"))
    blocks = blocks.select("id", "text_sha256", F.size("blocks").alias("n"), F.posexplode("blocks").alias("i", "block"))
    attempt = 0
    while True:
        keyed = blocks.select("id", "text_sha256", "n", "i", "block", *block_key(F.col("block"), attempt))
        keys = (keyed.groupBy("k0", "k1", "block").agg(F.lit(1).alias("one"))
                .groupBy("k0", "k1").agg(F.count("one").alias("texts")).checkpoint())
        if keys.where("texts > 1").isEmpty():
            break
        attempt += 1
    names = integer_names(keys.select("k0", "k1"), ["k0", "k1"])
    return keyed.drop("block").join(names, ["k0", "k1"]).select("id", "text_sha256", "n", "i", "name").checkpoint()


def text_names(texts: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Columns id, text_sha256, rounds and name for the rows (id, text) of ``texts``.

    Rows with equal ``rounds`` and ``name`` have equal texts, others don't.
    """
    parts = _named_blocks(texts, block_chars)
    most = parts.agg(F.max("n")).first()[0] or 1
    done = parts.where("n = 1").select("id", "text_sha256", F.lit(0).alias("rounds"), "name")
    for round_ in range(1, (most - 1).bit_length() + 1):
        pairs = (parts.where("n > 1").groupBy("id", "text_sha256", "n", F.expr("i div 2").alias("i"))
                 .agg(F.max(F.expr("if(i % 2 = 0, name, 0)")).alias("a"), F.max(F.expr("if(i % 2 = 1, name, 0)")).alias("b")))
        names = integer_names(pairs.select("a", "b").distinct(), ["a", "b"])
        parts = pairs.join(names, ["a", "b"]).select(
            "id", "text_sha256", F.expr("(n + 1) div 2").alias("n"), "i", "name").checkpoint()
        done = done.unionByName(parts.where("n = 1").select("id", "text_sha256", F.lit(round_).alias("rounds"), "name"))
    return done.distinct()


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 block_chars: int = BLOCK_CHARS) -> DataFrame:
    """For every document, the copy of its text that stays.

    Columns: ``id_col``, keep_id (the largest id with an equal text),
    group_size, kept and text_sha256. Texts are equal if they are identical with
    A-Z in lower case; null is empty. Rows that repeat both id and text count
    as one, and rows with a null id are left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), ascii_lower(F.col(text_col)).alias("text")).where("id IS NOT NULL")
    named = text_names(texts, block_chars)
    groups = named.groupBy("rounds", "name").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    return named.join(groups, ["rounds", "name"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`exact_copies` of all documents."""
    return exact_copies(spark.read.parquet(table_path(tables_dir, "documents")))
