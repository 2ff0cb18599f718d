"""Readers: a CSV export round-trips, including quotes, commas, line breaks and nulls."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql.types import StructType

from blotter.plans import profile
from blotter.sources.tables import INCIDENT_FIELDS, read_incident_csv, read_incident_log, write_incident_csv


def test_csv_round_trip(spark, odd):
    rows = read_incident_log(spark, odd).orderBy("record_id").select(*INCIDENT_FIELDS).limit(500)
    # Made-up awkward descriptions: embedded quotes, a comma and a line break.
    extra = spark.createDataFrame(
        [("2024-01-01 00:01:00", "THEFT", 'SAID "HELLO", LEFT', "Monday", "NORTH", "NONE", "1 Block of A ST", -1.5, 2.5),
         (None, None, "TWO\nLINES", None, None, None, None, None, None)],
        rows.schema)
    src = rows.unionByName(extra)
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "incidents_csv")
    src.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).csv(out)
    back = read_incident_csv(spark, out)
    assert back.columns == INCIDENT_FIELDS
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, src.collect()), key=repr)


# Made-up awkward values.
ODD_TEXTS = [None, "", " ", " a ", "\t", "a,b", 'q"q', '"', '""', "\\", '\\"', "a\\", "x\ny", "x\r\ny", "x\ry", "\n", "\r", "#c",
             "NA", "007", "null", "\\N", "é日", " x ", "﻿x", '"x,\n"\r', "\x00", " ", "long " * 40_000]


def test_csv_keeps_every_value(spark, odd):
    extra = [(i, x, x, x, x, x, x, x, None if i % 2 else 0.1 * i, -1e-7 * i) for i, x in enumerate(ODD_TEXTS)]
    rows = read_incident_log(spark, odd)
    rows = rows.unionByName(spark.createDataFrame(extra, rows.schema))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_incident_csv(rows, os.path.join(folder, "incident_log.csv"), records_per_file=5000)
    assert sorted(map(tuple, read_incident_log(spark, folder).collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)
    # Jobs over the incident table run on the export.
    assert profile.category_counts(spark, folder).count() > 5


def test_csv_with_windows_line_ends(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "export.csv")
    with open(path, "w", newline="", encoding="utf-8") as file:
        file.write("a,b,c\r\n1,\"\",2.5\r\n2,,\r\n3,\"x \"\"y\"\", z\",7\r\n")
    got = read_incident_csv(spark, path, StructType.fromDDL("a int, b string, c double")).collect()
    assert [tuple(r) for r in got] == [(1, "", 2.5), (2, None, None), (3, 'x "y", z', 7.0)]
