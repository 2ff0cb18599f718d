"""Run metrics: long form and batch-size comparison against SQL; repeated writes keep one copy."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from blotter.plans import metrics as M
from blotter.sources import metrics_store as MS
from blotter.sources.tables import read_batch_metrics
from tests.compare import assert_same


def test_store_matches_sql_and_is_idempotent(spark, odd):
    first = M.batch_metrics_store(spark, odd)
    assert_same(first, M.BATCH_METRICS_STORE_SQL, odd)
    n_first = first.count()
    again = M.batch_metrics_store(spark, odd)
    assert again.count() == n_first
    assert again.groupBy("run_id", "model", "metric").count().where("count > 1").count() == 0


def test_batch_size_comparison_matches_sql(spark, odd):
    assert_same(M.batch_size_comparison(spark, odd), M.BATCH_SIZE_COMPARISON_SQL, odd)


def test_one_table_keeps_one_copy_of_each_run(spark, sf0001):
    """Repeated, changed and broken writes all go to the same table."""
    runs = MS.to_long(read_batch_metrics(spark, sf0001)).cache()
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "runs")
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    files = lambda: {f: os.stat(f).st_mtime_ns for f in glob.glob(path + "/run_id=*/*.parquet")}
    # A write that broke off has stored some of the runs; the next one adds the others.
    MS.write_runs(runs.where("run_id % 2 = 0"), path)
    part = files()
    MS.write_runs(runs, path)
    first, earlier = files(), MS.read_runs(spark, path)
    assert part and part.items() < first.items()
    MS.write_runs(runs, path)
    assert files() == first and rows(earlier) == rows(runs)
    changed = runs.agg(F.max("run_id")).first()[0]
    new = runs.withColumn("value", F.when(F.col("run_id") == changed, F.lit(0.5)).otherwise(F.col("value")))
    MS.write_runs(new, path)
    assert rows(MS.read_runs(spark, path)) == rows(new)
    assert {f for f, time in files().items() if first.get(f) == time} == {f for f in first if f"run_id={changed}/" not in f}


def test_the_job_uses_one_table(spark, sf0001):
    one, two = M.batch_metrics_store(spark, sf0001), M.batch_metrics_store(spark, sf0001)
    assert set(one.inputFiles()) == set(two.inputFiles())
