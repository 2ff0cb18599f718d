"""Lines that many documents share, dropped from all but one of them.

The lines of all texts are exploded and hashed, the documents that hold each hash
are counted, and the lines found too often are dropped. What remains of a text is
put together again by position. Texts are shuffled once, to meet the positions of
their dropped lines; before that only hashes and positions move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.skew import join_by_demand
from blotter.llm.text_columns import ascii_lower
from blotter.session import ensure_checkpoint_dir
from blotter.sources.tables import table_path

BLANKS = " \t\n\x0b\f\r"


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without those at the ascending positions ``dropped``, as the runs between them."""
    starts = F.concat(F.array(F.lit(0)), F.transform(dropped, lambda at: at + 1))
    ends = F.concat(dropped, F.array(F.size(lines)))
    return F.flatten(F.zip_with(starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """For every document ``id_col``, n_lines, n_dropped and ``text_col``, the text that stays.

    Lines end at a line feed. Two lines are the same if they are equal without
    the blanks around them and with A-Z in lower case. A line of at least
    ``min_chars`` characters that occurs in at least ``min_docs`` documents stays
    in the one with the smallest id, as often as it occurs there, and goes from
    all others. Null and empty texts are one empty line. Rows that repeat both
    id and text count as one document, but each is returned. Rows with a null id
    keep all lines and don't count; of different texts under one id, each keeps
    the lines that are due to this id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("mark", F.xxhash64("text"))
    keys = (texts.where("id IS NOT NULL")
            .select("id", "mark", F.posexplode(F.split(ascii_lower(F.col("text")), "\n")).alias("at", "line"))
            .withColumn("line", F.btrim("line", F.lit(BLANKS))).where(F.length("line") >= min_chars))
    # Two hashes of 64 bits with different seeds make a clash of lines unlikely at any size.
    hashed = keys.select("id", "mark", "at", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))
    hashed = hashed.checkpoint()
    shared = (hashed.groupBy("h1", "h2", "id").agg(F.count("*").alias("rows"))
              .groupBy("h1", "h2").agg(F.count("*").alias("docs"), F.min("id").alias("first_id"), F.sum("rows").alias("rows"))
              .where(F.col("docs") >= min_docs).drop("docs"))
    extra = join_by_demand(hashed, shared, ["h1", "h2"], "rows").where("id <> first_id")
    dropped = extra.groupBy("id", "mark").agg(F.array_sort(F.collect_set("at")).alias("dropped"))
    lines = F.split("text", "\n")
    return (texts.join(dropped, ["id", "mark"], "left")
            .select(F.col("id").alias(id_col), F.size(lines).cast("long").alias("n_lines"),
                    F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
                    F.when(F.col("dropped").isNull(), F.col("text"))
                    .otherwise(F.array_join(_without(lines, F.col("dropped")), "\n")).alias(text_col)))


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns doc_id, n_lines, n_dropped and kept_sha256, the digest of the text that stays, for every document."""
    kept = drop_shared_lines(spark.read.parquet(table_path(tables_dir, "documents")))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
