"""Declared schemas of the three inputs and their readers.

Reading with a declared schema avoids a schema-inference pass over the data
and makes a drifted input fail loudly instead of silently changing types.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The nine incident fields in the order the producer sends them.
INCIDENT_FIELDS = ["Dates", "Category", "Descript", "DayOfWeek", "PdDistrict",
                   "Resolution", "Address", "X", "Y"]

INCIDENT_LOG_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("Dates", T.StringType()),
    T.StructField("Category", T.StringType()),
    T.StructField("Descript", T.StringType()),
    T.StructField("DayOfWeek", T.StringType()),
    T.StructField("PdDistrict", T.StringType()),
    T.StructField("Resolution", T.StringType()),
    T.StructField("Address", T.StringType()),
    T.StructField("X", T.DoubleType()),
    T.StructField("Y", T.DoubleType()),
])

PAYLOAD_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

# Score columns of a recorded run: (column, model, metric).
METRIC_COLUMNS = [
    ("LogRegAcc", "logistic_regression", "accuracy"),
    ("NaiveBayesAcc", "naive_bayes", "accuracy"),
    ("RandomForestAcc", "random_forest", "accuracy"),
    ("LogRegPre", "logistic_regression", "precision"),
    ("NaiveBayesPre", "naive_bayes", "precision"),
    ("RandomForestPre", "random_forest", "precision"),
    ("LogRecRe", "logistic_regression", "recall"),
    ("NaiveBayesRe", "naive_bayes", "recall"),
    ("RandomForestRe", "random_forest", "recall"),
]

BATCH_METRICS_SCHEMA = T.StructType(
    [T.StructField("run_id", T.LongType()),
     T.StructField("recorded_at", T.TimestampNTZType()),
     T.StructField("batch_size", T.LongType())]
    + [T.StructField(name, T.DoubleType()) for name, _, _ in METRIC_COLUMNS])


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return posixpath.join(tables_dir.rstrip("/"), f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, asked of the file system that serves it."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def read_incident_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incident export, one row per exported record (copies included).

    It is ``incident_log.parquet`` or, where there is none, the file or folder
    ``incident_log.csv``, so every incident job also runs on a CSV export.
    """
    path = table_path(tables_dir, "incident_log")
    export = posixpath.join(tables_dir, "incident_log.csv")
    if not path_exists(spark, path) and path_exists(spark, export):
        return read_incident_csv(spark, export, INCIDENT_LOG_SCHEMA)
    return spark.read.schema(INCIDENT_LOG_SCHEMA).parquet(path)


def read_payload_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The received payload lines as a static table."""
    return spark.read.schema(PAYLOAD_LINES_SCHEMA).parquet(table_path(tables_dir, "payload_lines"))


def read_batch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recorded per-run model quality."""
    return spark.read.schema(BATCH_METRICS_SCHEMA).parquet(table_path(tables_dir, "batch_metrics"))


CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_incident_csv(spark: SparkSession, path: str,
                      schema: T.StructType | None = None) -> DataFrame:
    """An incident export stored as CSV with a header line.

    Text comes back as it was written, with its blanks, quotes, backslashes and
    line breaks. An empty field is null, and a quoted empty field is empty text.
    Lines end as the header does. Without ``schema`` the columns are the nine
    incident fields with ``X`` and ``Y`` as doubles and everything else as text.

    Fields may hold line breaks, so one task reads a whole file. A large export
    should consist of many files, as :func:`write_incident_csv` makes them.
    """
    if schema is None:
        schema = T.StructType([
            T.StructField(name, T.DoubleType() if name in ("X", "Y") else T.StringType())
            for name in INCIDENT_FIELDS])
    header = spark.read.option("lineSep", "\n").text(path).first()
    line_end = "\r\n" if header and header.value.endswith("\r") else "\n"
    # Empty fields are read as a text that no export can hold, and that text as null.
    return (spark.read.schema(schema).options(**CSV_OPTIONS, nullValue=uuid.uuid4().hex, emptyValue="")
            .options(multiLine=True, lineSep=line_end, mode="PERMISSIVE").csv(path))


def write_incident_csv(incidents: DataFrame, path: str, records_per_file: int = 1_000_000) -> None:
    """Write rows as CSV files that :func:`read_incident_csv` reads back unchanged; ``path`` must be new."""
    incidents.write.options(**CSV_OPTIONS, emptyValue='""', maxRecordsPerFile=records_per_file).csv(path)


def distinct_records(incidents: DataFrame) -> DataFrame:
    """One row per ``record_id``; repeated export rows are exact copies."""
    return incidents.dropDuplicates(["record_id"])
