"""The recorded run metrics in long form, stored partitioned by run.

Writes use dynamic partition overwrite: only the runs being written are
replaced, so a retried or repeated write leaves exactly one copy of each run.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import ensure_checkpoint_dir
from blotter.sources.tables import METRIC_COLUMNS, path_exists

COLUMNS = ["run_id", "recorded_at", "batch_size", "model", "metric", "value"]


def to_long(metrics: DataFrame) -> DataFrame:
    """(run_id, recorded_at, batch_size, model, metric, value), one row per run and score column.

    Repeated rows of a run are exact copies and count once.
    """
    runs = metrics.dropDuplicates(["run_id"])
    cells = F.array(*[F.struct(F.lit(model).alias("model"), F.lit(metric).alias("metric"),
                               F.col(col).alias("value")) for col, model, metric in METRIC_COLUMNS])
    return runs.select("run_id", "recorded_at", "batch_size", F.inline(cells))


def write_runs(long_metrics: DataFrame, path: str) -> None:
    """Bring the table at ``path``, partitioned by ``run_id``, to the state of ``long_metrics``.

    Only runs that are missing or differ are written, each in place of its old
    copy. So a repeated write leaves all files as they are, and a write after a
    broken one completes it. Rows are first gathered by run (nine rows each), so
    every run folder receives a single file.
    """
    spark = long_metrics.sparkSession
    if path_exists(spark, path):
        ensure_checkpoint_dir(spark)
        new, old = long_metrics.alias("new"), read_runs(spark, path).alias("old")
        same = reduce(and_, (F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in COLUMNS))
        changed = new.join(old, same, "left_anti").select("run_id").distinct()
        # The table is read to the end before any of it is replaced.
        long_metrics = long_metrics.join(changed, "run_id", "left_semi").checkpoint()
    (long_metrics.repartition("run_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(path))


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """The stored long metrics."""
    schema = "recorded_at timestamp_ntz, batch_size bigint, model string, metric string, value double, run_id bigint"
    return spark.read.schema(schema).parquet(path).select(COLUMNS)


def by_batch_size(long_metrics: DataFrame) -> DataFrame:
    """(batch_size, metric, n_runs, logistic_regression, naive_bayes, random_forest).

    Means of the non-null values over runs with a known batch size; the
    three models are pivoted into columns with their names fixed up front.
    """
    known = long_metrics.where(F.col("batch_size").isNotNull())
    wide = (known.groupBy("batch_size", "metric")
            .pivot("model", ["logistic_regression", "naive_bayes", "random_forest"]).agg(F.avg("value")))
    runs = known.groupBy("batch_size").agg(F.count_distinct("run_id").alias("n_runs"))
    return wide.join(runs, "batch_size").select(
        "batch_size", "metric", "n_runs", "logistic_regression", "naive_bayes", "random_forest")
