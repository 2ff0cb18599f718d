"""A corpus pipeline: from raw documents to sampled SentencePiece ids.

Each stage takes ``(spark, docs, tables_dir)`` and works on all rows that the one
before it kept. The rows are written between stages, so a stage can be repeated
without those before it. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.exact_dedup import exact_copies
from blotter.llm.language_id import UNKNOWN, identify_languages, train_trigrams
from blotter.llm.mixing import mix_sources
from blotter.llm.near_dedup import near_duplicate_groups
from blotter.llm.pieces import encode_texts
from blotter.session import job_dir
from blotter.sources.tables import table_path


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``kept``; rows that are equal in all columns count once.

    Different rows under one doc_id stay or go together, and rows without a doc_id go.
    """
    marked = docs.withColumn("equal_rows", F.xxhash64(*docs.columns))
    return (marked.join(kept.select("doc_id"), "doc_id", "left_semi")
            .dropDuplicates(["doc_id", "equal_rows"]).select(docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are in no language: those without letters or with random ones."""
    found = identify_languages(docs, train_trigrams(docs), "doc_id", "text", "lang", "source", ["source"])
    return _only(docs, found.where(F.col("language") != UNKNOWN))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the largest doc_id."""
    return _only(docs, exact_copies(docs).where("kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest doc_id."""
    return _only(docs, near_duplicate_groups(docs).where("doc_id = component_id"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of small sources; every document stays at least once."""
    times = mix_sources(docs).groupBy("doc_id").agg(F.max("epoch").alias("times"))
    times = times.withColumnRenamed("doc_id", "mixed_id").withColumnRenamed("times", "mixed_times")
    return (docs.join(times, F.col("doc_id") == F.col("mixed_id"))
            .withColumn("mixed_epoch", F.explode(F.expr("sequence(1, mixed_times)"))).select(docs.columns))


def sampled_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Columns doc_id, pieces and lossless; the vocabulary is in $TOKENIZER_DIR."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mixture", mixed_sources),
    ("pieces", sampled_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents and return what the last one gives."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    folder = job_dir(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, str(number))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
