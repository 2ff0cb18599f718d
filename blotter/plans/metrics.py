"""Jobs over the recorded per-run model quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.session import job_dir, source_tag
from blotter.sources import metrics_store as MS
from blotter.sources.tables import read_batch_metrics


def batch_metrics_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the run metrics in long form, partitioned by run, in one table; return this table."""
    path = job_dir(spark, "run_metrics", source_tag(tables_dir))
    MS.write_runs(MS.to_long(read_batch_metrics(spark, tables_dir)), path)
    return MS.read_runs(spark, path)


_LONG_SQL = "\nUNION ALL\n".join(
    f"SELECT run_id, recorded_at, batch_size, '{model}' AS model, '{metric}' AS metric, {col} AS value "
    f"FROM (SELECT DISTINCT * FROM batch_metrics)"
    for col, model, metric in [
        ("LogRegAcc", "logistic_regression", "accuracy"), ("NaiveBayesAcc", "naive_bayes", "accuracy"),
        ("RandomForestAcc", "random_forest", "accuracy"), ("LogRegPre", "logistic_regression", "precision"),
        ("NaiveBayesPre", "naive_bayes", "precision"), ("RandomForestPre", "random_forest", "precision"),
        ("LogRecRe", "logistic_regression", "recall"), ("NaiveBayesRe", "naive_bayes", "recall"),
        ("RandomForestRe", "random_forest", "recall")])
BATCH_METRICS_STORE_SQL = _LONG_SQL


def batch_size_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean recorded accuracy, precision and recall of each model per batch size."""
    return MS.by_batch_size(MS.to_long(read_batch_metrics(spark, tables_dir)))


BATCH_SIZE_COMPARISON_SQL = f"""
WITH l AS ({_LONG_SQL})
SELECT batch_size, metric, count(DISTINCT run_id) AS n_runs,
       avg(value) FILTER (WHERE model = 'logistic_regression') AS logistic_regression,
       avg(value) FILTER (WHERE model = 'naive_bayes') AS naive_bayes,
       avg(value) FILTER (WHERE model = 'random_forest') AS random_forest
FROM l WHERE batch_size IS NOT NULL GROUP BY batch_size, metric
"""
