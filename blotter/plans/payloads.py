"""Batch views of the payload stream's decoding: records, bound fields, coordinates, rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources import payloads as PL
from blotter.sources.tables import read_payload_lines


def decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every usable payload line as an ordered list of values."""
    return PL.decode_records(read_payload_lines(spark, tables_dir))


def bind_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine-value records with the incident field names, all as text."""
    return PL.bind(decode_payloads(spark, tables_dir))


def cast_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bound records' X and Y as doubles and as single-precision floats; unreadable text gives null."""
    bound = bind_fields(spark, tables_dir)
    x, y = PL.to_number(F.col("X")), PL.to_number(F.col("Y"))
    return bound.select("line_id", "position", x.alias("X"), y.alias("Y"),
                        x.cast("float").alias("X_float"), y.cast("float").alias("Y_float"))


def payload_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose exact payload text arrived earlier under another line_id.

    One row per replayed line: its line_id and arrival, and the line_id and
    arrival of the first line with the same text (earliest arrival, then
    lowest line_id). Null and empty payloads are not compared. Only a 256-bit
    digest of each payload is shuffled, and the first line per text comes
    from a partially aggregated min, so a text replayed very often costs one
    row per partition.
    """
    lines = (read_payload_lines(spark, tables_dir)
             .where(F.col("payload").isNotNull() & (F.col("payload") != ""))
             .select("line_id", "arrived_at", F.sha2("payload", 256).alias("_digest")))
    first = lines.groupBy("_digest").agg(F.min(F.struct("arrived_at", "line_id")).alias("_first"))
    return (lines.join(first, "_digest")
            .where(F.col("line_id") != F.col("_first")["line_id"])
            .select("line_id", "arrived_at", F.col("_first")["line_id"].alias("first_line_id"),
                    F.col("_first")["arrived_at"].alias("first_arrived_at")))


PAYLOAD_REPLAYS_SQL = """
WITH l AS (SELECT line_id, arrived_at, payload FROM payload_lines WHERE payload IS NOT NULL AND payload <> ''),
r AS (SELECT line_id, arrived_at,
             first_value(line_id) OVER (PARTITION BY payload ORDER BY arrived_at, line_id) AS first_line_id,
             first_value(arrived_at) OVER (PARTITION BY payload ORDER BY arrived_at, line_id) AS first_arrived_at
      FROM l)
SELECT * FROM r WHERE line_id <> first_line_id
"""
