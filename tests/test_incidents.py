"""Repaired places, combined sources, and results that outlive a second run of their job."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blotter.operators.incidents import INCIDENT_VALUES, combine_incidents, repair_coordinates
from blotter.plans import clustering, metrics, profile
from blotter.streaming import jobs

# All records here are made up for the tests.
VALUES = "Dates string, Category string, Descript string, DayOfWeek string, PdDistrict string, " \
         "Resolution string, Address string, X double, Y double"


def test_unknown_places_come_from_the_address(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, 1.0, 2.0, "Elm St"), (2, 1.0, 2.0, " ELM ST "), (3, 9.0, 9.0, "elm st"),
            (4, 0.0, 0.0, "elm st\t"), (5, None, 5.0, "Elm St"), (6, nan, 1.0, "Elm  St"), (7, inf, 1.0, None),
            (8, None, None, " "), (9, 4.0, 3.0, "Oak"), (10, 4.0, 1.0, "oak"), (11, None, None, "OAK"), (12, 0.0, 7.0, "")]
    got = {r["record_id"]: tuple(r)[1:] for r in
           repair_coordinates(spark.createDataFrame(rows, "record_id long, X double, Y double, Address string")).collect()}
    assert len(got) == len(rows)
    assert got[3] == (9.0, 9.0, "recorded") and got[12] == (0.0, 7.0, "recorded")
    assert got[4] == got[5] == (1.0, 2.0, "address") and got[11] == (4.0, 1.0, "address")
    assert got[6] == got[7] == got[8] == (None, None, "none")


def test_each_incident_is_combined_once(spark):
    one = ("d", "A", None, "Monday", "P", "NONE", "Elm", 1.0, None)
    two = ("d", "a", None, "Monday", "P", "NONE", "Elm", 1.0, None)
    export = spark.createDataFrame([(1, *one), (2, *one)], f"record_id long, {VALUES}")
    streamed = spark.createDataFrame([(7, 0, *one), (9, 0, *two), (8, 5, *two), (8, 3, *two)],
                                     f"line_id long, position int, {VALUES}")
    got = combine_incidents(export, streamed).collect()
    assert sorted((r["source"], r["record_id"], r["line_id"], r["position"]) for r in got if r["source"] == "export") == [
        ("export", 1, None, None), ("export", 2, None, None)]
    assert [(r["record_id"], r["line_id"], r["position"], *(r[c] for c in INCIDENT_VALUES))
            for r in got if r["source"] == "stream"] == [(None, 8, 3, *two)]


@pytest.mark.parametrize("job", [profile.incident_load, profile.incident_profile, metrics.batch_metrics_store,
                                 ])
def test_results_outlive_a_second_run(spark, odd, job):
    first = job(spark, odd)
    second = job(spark, odd)
    assert first.count() == second.count() > 0


def test_clock_time_does_not_depend_on_the_session_zone(spark, odd):
    want = profile.top_times_of_day(spark, odd).collect()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert profile.top_times_of_day(spark, odd).collect() == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_cluster_profile_counts_every_record(spark, odd):
    got = clustering.cluster_category_profile(spark, odd)
    want = clustering.located(spark, odd).where("Category IS NOT NULL").groupBy("Category").count()
    assert {tuple(r) for r in got.groupBy("Category").agg(F.sum("n")).collect()} == {tuple(r) for r in want.collect()}
    assert all(abs(r[1] - 1) < 1e-9 for r in got.groupBy("cluster").agg(F.sum("share")).collect())


def test_smoothing_curve_agrees_with_the_single_fit(spark, odd):
    curve = jobs.stream_batch_smoothing_sweep(spark, odd)
    single = jobs.stream_batch_naive_bayes_metrics(spark, odd)
    one = {r["line_id"]: (r["weighted_f1"], r["accuracy"]) for r in curve.where("smoothing = 1").collect()}
    want = {r["line_id"]: (r["weighted_f1"], r["accuracy"]) for r in single.collect()}
    assert one.keys() == want.keys() and want
    assert all(one[k] == pytest.approx(want[k]) for k in want)
    assert curve.count() == 5 * len(want)
