"""Per-batch analyses of decoded stream records, one batch per payload line.

Every function takes the records of any number of lines and computes its
result for each ``line_id`` separately, with grouped aggregations and windows
partitioned by line, so a micro-batch holding many lines is analysed in one
set of distributed jobs. A line carries at most a bounded number of records,
so per-line windows stay small.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.split import is_train
from blotter.functions.text import description_terms
from blotter.operators import cluster as C
from blotter.operators import evaluate as EV
from blotter.operators import features as FE
from blotter.operators import naive_bayes as NB
from blotter.plans.models import fit_naive_bayes

LINE = ["line_id"]
CATEGORICAL = ["DayOfWeek", "PdDistrict", "Resolution", "Address"]


def record_key(line_id: str = "line_id", position: str = "position"):
    """A stream record's key text ``<line_id>:<position>``."""
    return F.concat_ws(":", F.col(line_id).cast("string"), F.col(position).cast("string"))


def batch_counts(records: DataFrame, rejects: DataFrame, lines: DataFrame) -> DataFrame:
    """(line_id, arrived_at, n_records, n_rejected) for lines that delivered records."""
    n = records.groupBy("line_id").agg(F.count(F.lit(1)).alias("n_records"))
    wrong = (rejects.where(F.col("reason") == "wrong_width").groupBy("line_id")
             .agg(F.count(F.lit(1)).alias("n_rejected")))
    return (n.join(lines.select("line_id", "arrived_at"), "line_id").join(wrong, "line_id", "left")
            .select("line_id", "arrived_at", "n_records",
                    F.coalesce("n_rejected", F.lit(0)).cast("long").alias("n_rejected")))


def category_counts(records: DataFrame) -> DataFrame:
    """(line_id, Category, n); a null category is a group."""
    return records.groupBy("line_id", "Category").agg(F.count(F.lit(1)).alias("n"))


def top_descriptions(records: DataFrame, k: int = 20) -> DataFrame:
    """(line_id, rank, Descript, n): each line's k most frequent descriptions."""
    counts = records.groupBy("line_id", "Descript").agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.partitionBy("line_id").orderBy(
        F.col("n").desc(), F.col("Descript").asc_nulls_last()))
    return (counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
            .select("line_id", "rank", "Descript", "n"))


def feature_scores(records: DataFrame) -> DataFrame:
    """(line_id, feature, score): chi-squared of X and Y scaled within each line."""
    kept = records.where(F.col("Category").isNotNull() & F.col("X").isNotNull() & F.col("Y").isNotNull())
    scaled = FE.min_max_scale(kept.select("line_id", "Category", "X", "Y"), ["X", "Y"], group_cols=LINE)
    return FE.chi2_scores(scaled.select("line_id", "Category", F.col("X_scaled").alias("X"),
                                        F.col("Y_scaled").alias("Y")), ["X", "Y"], "Category", LINE)


def categorical_scores(records: DataFrame) -> DataFrame:
    """(line_id, feature, score): chi-squared of per-line frequency codes of four columns."""
    kept = records.where(F.col("Category").isNotNull())
    for c in CATEGORICAL:
        kept = kept.where(F.col(c).isNotNull())
    long = kept.select("line_id", "Category", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in CATEGORICAL])))
    counts = long.groupBy("line_id", "column", "value").agg(F.count(F.lit(1)).alias("n"))
    code = F.row_number().over(Window.partitionBy("line_id", "column").orderBy(F.col("n").desc(), "value")) - 1
    codes = counts.withColumn("code", code.cast("int"))
    return FE.chi2_from_sums(FE.code_sums(kept, codes, CATEGORICAL, "Category", group_cols=LINE), LINE)


def cluster_sizes(records: DataFrame, k: int = 39, seed: int = 0) -> DataFrame:
    """(line_id, cluster, n) of per-line k-means on unscaled X and Y."""
    pts = records.where(F.col("X").isNotNull() & F.col("Y").isNotNull()).select("line_id", "position", "X", "Y")
    return C.grouped_kmeans(pts, "X", "Y", LINE, k, seed).sizes


def minibatch_cluster_sizes(records: DataFrame, k: int, batch_size: int, seed: int = 0) -> DataFrame:
    """(line_id, cluster, n) of per-line mini-batch k-means.

    One line's points (a bounded number) are handled by one pandas call;
    lines are spread over tasks by Spark.
    """
    _, minibatch = C.local_kmeans()
    pts = records.where(F.col("X").isNotNull() & F.col("Y").isNotNull()).select("line_id", "X", "Y")

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        labels = minibatch(pdf[["X", "Y"]].to_numpy(dtype=float), k, batch_size, seed)
        ids, n = np.unique(labels, return_counts=True)
        return pd.DataFrame({"line_id": pdf["line_id"].iloc[0], "cluster": ids.astype(np.int32),
                             "n": n.astype(np.int64)})

    return pts.groupBy("line_id").applyInPandas(fit, "line_id long, cluster int, n long")


def cluster_sweeps(records: DataFrame) -> DataFrame:
    """(line_id, param, value, cluster, n) for k 10/20/30, mini-batch sizes 1-5 and seeds 0-4.

    All thirteen clusterings of a line run in the same pandas call, so the
    points are shuffled to their line once.
    """
    lloyd, minibatch = C.local_kmeans()
    pts = records.where(F.col("X").isNotNull() & F.col("Y").isNotNull()).select("line_id", "X", "Y")

    def sweep(pdf: pd.DataFrame) -> pd.DataFrame:
        line_id = pdf["line_id"].iloc[0]
        xy = pdf[["X", "Y"]].to_numpy(dtype=float)
        frames = [_sizes(line_id, "k", k, lloyd(xy, k, 0)) for k in (10, 20, 30)]
        frames += [_sizes(line_id, "batch_size", b, minibatch(xy, 39, b, 0)) for b in range(1, 6)]
        frames += [_sizes(line_id, "seed", s, lloyd(xy, 39, s)) for s in range(5)]
        return pd.concat(frames, ignore_index=True)

    def _sizes(line_id, param, value, labels):
        ids, n = np.unique(labels, return_counts=True)
        return pd.DataFrame({"line_id": line_id, "param": param, "value": np.int32(value),
                             "cluster": ids.astype(np.int32), "n": n.astype(np.int64)})

    return pts.groupBy("line_id").applyInPandas(
        sweep, "line_id long, param string, value int, cluster int, n long")


def labelled(records: DataFrame) -> DataFrame:
    """Records with a category, keyed ``line_id:position``, split and tokenized."""
    key = record_key()
    return (records.where(F.col("Category").isNotNull())
            .select("line_id", key.alias("key"), "Category", "Descript",
                    is_train(key).alias("is_train"), description_terms(F.col("Descript")).alias("terms")))


def naive_bayes_scored(rows: DataFrame, smoothing: float = 1.0) -> tuple[DataFrame, NB.NaiveBayesModel]:
    """Per-line naive Bayes fitted on each line's training rows; the test rows with predictions.

    The fitted model's tables are persisted; the caller unpersists them
    once the predictions are written.
    """
    model = fit_naive_bayes(rows, smoothing, LINE).persist()
    test = rows.where(~F.col("is_train"))
    pred = NB.predict(model, test, "key", "terms")
    scored = test.select("line_id", "key", "Category").join(pred, ["line_id", "key"])
    return scored, model


def eligible_lines(rows: DataFrame) -> DataFrame:
    """(line_id, batch_size, n_train, n_test, n_train_classes) for lines with test rows and training rows."""
    return (rows.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("batch_size"), F.count_if("is_train").alias("n_train"),
        F.count_if(~F.col("is_train")).alias("n_test"),
        F.count_distinct(F.when(F.col("is_train"), F.col("Category"))).alias("n_train_classes"))
        .where((F.col("n_train") > 0) & (F.col("n_test") > 0)))


def naive_bayes_metrics(records: DataFrame, hold=lambda df: df) -> DataFrame:
    """(line_id, batch_size, n_train, n_test, accuracy, weighted_f1) of per-line naive Bayes.

    ``hold`` persists a DataFrame that several steps reuse (the labelled rows).
    """
    rows = hold(labelled(records))
    scored, model = naive_bayes_scored(rows)
    for table in (model.classes, model.summary, model.weights):
        hold(table)
    metrics = EV.weighted_f1_accuracy(scored, group_cols=LINE)
    return (eligible_lines(rows).join(metrics, "line_id")
            .select("line_id", "batch_size", "n_train", "n_test", "accuracy", "weighted_f1"))
