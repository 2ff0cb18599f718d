"""Repairing incident records and bringing those of several sources together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INCIDENT_VALUES = ["Dates", "Category", "Descript", "DayOfWeek", "PdDistrict", "Resolution", "Address", "X", "Y"]


def repair_coordinates(records: DataFrame) -> DataFrame:
    """(record_id, X, Y, source): records without a known place take the usual one of their address.

    A place is known if both coordinates are finite and not both 0.0, the
    placeholder. An address's usual place is the pair that most of its located
    records have, ties going to the lower X, then Y. Addresses are compared in
    lower case without surrounding white space; a null or blank one has no
    place. ``source`` is 'recorded', 'address' or 'none'.
    """
    def finite(name: str):
        return F.col(name).isNotNull() & ~F.isnan(name) & (F.abs(name) != float("inf"))

    known = F.coalesce(finite("X") & finite("Y") & ~((F.col("X") == 0) & (F.col("Y") == 0)), F.lit(False))
    address = F.nullif(F.lower(F.regexp_replace("Address", r"(?U)\A\s+|\s+\z", "")), F.lit(""))
    rows = records.select("record_id", "X", "Y", known.alias("known"), address.alias("address"))
    usual = (rows.where("known AND address IS NOT NULL").groupBy("address", "X", "Y").agg(F.count("*").alias("n"))
             .groupBy("address").agg(F.min(F.struct(-F.col("n"), "X", "Y")).alias("place")))
    found = (rows.where("NOT known").select("record_id", "address").join(usual, "address", "left")
             .select("record_id", "place.X", "place.Y",
                     F.when(F.col("place").isNull(), "none").otherwise("address").alias("source")))
    return rows.where("known").select("record_id", "X", "Y", F.lit("recorded").alias("source")).unionByName(found)


def combine_incidents(export: DataFrame, streamed: DataFrame) -> DataFrame:
    """Exported and streamed records in one table that holds each incident once.

    All ``export`` rows stay. Of ``streamed`` rows (line_id, position and the nine
    values) that are equal in all values, nulls included, the earliest stays,
    unless an exported record has the same values. Only one row for each
    distinct record is kept while grouping, so a record that is replayed very
    often costs no more than others.
    """
    exported = export.select(F.lit("export").alias("source"), "record_id", F.lit(None).cast("long").alias("line_id"),
                             F.lit(None).cast("int").alias("position"), *INCIDENT_VALUES)
    both = (exported.select("line_id", "position", *INCIDENT_VALUES, F.lit(True).alias("exported"))
            .unionByName(streamed.select("line_id", "position", *INCIDENT_VALUES, F.lit(False).alias("exported"))))
    first = both.groupBy(*INCIDENT_VALUES).agg(
        F.max("exported").alias("exported"), F.min(F.struct("line_id", "position")).alias("first"))
    return exported.unionByName(first.where("NOT exported").select(
        F.lit("stream").alias("source"), F.lit(None).cast("long").alias("record_id"),
        "first.line_id", "first.position", *INCIDENT_VALUES))
