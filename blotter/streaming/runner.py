"""Running a payload stream through a per-micro-batch function into idempotent tables.

Every job reads the payload lines as a stream with a declared schema, hands
each micro-batch to a function that returns named result tables, and writes
each table to ``<job>/<table>/epoch=<id>`` with overwrite. The stream's
checkpoint fixes which lines belong to which epoch, so a retried or restarted
epoch rewrites the same folder: every line lands exactly once.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from blotter.session import job_dir, source_tag
from blotter.sources.tables import PAYLOAD_LINES_SCHEMA, table_path

MAX_FILES_KEY = "blotter.stream.maxFilesPerTrigger"

# A payload line is up to several hundred kilobytes of text, so a task reads few lines at a time.
READER_ROWS_KEY = "spark.sql.parquet.columnarReaderBatchSize"
READER_ROWS = "32"

BatchFn = Callable[[DataFrame, int, Callable[[DataFrame], DataFrame]], dict[str, DataFrame]]


def read_payload_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Payload lines as a streaming DataFrame from a folder of parquet files or a single file."""
    reader = spark.readStream.schema(PAYLOAD_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not _is_dir(spark, path):
        folder, name = posixpath.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_dir(spark: SparkSession, name: str, source: str) -> str:
    """The job's folder, keyed by the job name and its source path."""
    return job_dir(spark, "streams", name, source_tag(source))


def run_payload_job(spark: SparkSession, tables_dir: str, name: str, fn: BatchFn,
                    outputs: dict[str, T.StructType]) -> dict[str, DataFrame]:
    """Run (or resume) job ``name`` over all available payload lines; return its tables.

    ``fn(batch, epoch_id, hold)`` returns the micro-batch's tables; ``hold``
    persists a DataFrame that several tables reuse until they are written.
    The stream runs with an available-now trigger: it processes what has
    arrived since the last checkpoint and stops. A micro-batch takes at most as
    many files as the session setting ``blotter.stream.maxFilesPerTrigger`` says
    (100 if unset). Results are read back from the written tables.
    """
    source = table_path(tables_dir, "payload_lines")
    out = stream_dir(spark, name, source)
    most_files = int(spark.conf.get(MAX_FILES_KEY, "100"))

    def write(batch: DataFrame, epoch_id: int) -> None:
        held: list[DataFrame] = []

        def hold(df: DataFrame) -> DataFrame:
            held.append(df.persist())
            return df

        try:
            tables = fn(batch, epoch_id, hold)
            for table, df in tables.items():
                df.write.mode("overwrite").parquet(posixpath.join(out, table, f"epoch={epoch_id}"))
        finally:
            for df in held:
                df.unpersist()

    # A stream keeps the session's settings as they are when it starts.
    reader_rows = spark.conf.get(READER_ROWS_KEY)
    spark.conf.set(READER_ROWS_KEY, READER_ROWS)
    try:
        query = (read_payload_stream(spark, source, most_files).writeStream
                 .queryName(f"{name}_{os.getpid()}_{abs(hash(out)) % 10_000}")
                 .option("checkpointLocation", posixpath.join(out, "_checkpoint"))
                 .trigger(availableNow=True)
                 .foreachBatch(write)
                 .start())
    finally:
        spark.conf.set(READER_ROWS_KEY, reader_rows)
    query.awaitTermination()
    return {table: read_output(spark, posixpath.join(out, table), schema) for table, schema in outputs.items()}


def read_output(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A job table with the given columns; empty when nothing was written yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
    return df.select(*schema.fieldNames())
