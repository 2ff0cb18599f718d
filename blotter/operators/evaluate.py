"""Classifier quality from scored rows (true class text, predicted class text).

Everything is computed from one grouped confusion table, so any number of
models, sweep points or stream batches are evaluated in a single aggregation
keyed by ``group_cols``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion(scored: DataFrame, true: str = "Category", pred: str = "predicted",
              group_cols: list[str] | None = None, weight: str | None = None) -> DataFrame:
    """(group..., true, pred, cnt); a row counts as ``weight`` rows if given."""
    group_cols = group_cols or []
    return scored.groupBy(*group_cols, F.col(true).alias("_t"), F.col(pred).alias("_p")).agg(
        (F.sum(weight) if weight else F.count(F.lit(1))).alias("cnt"))


def per_class(conf: DataFrame, group_cols: list[str]) -> DataFrame:
    """(group..., class, n_true, n_predicted, correct) for classes seen as true or predicted."""
    true_side = conf.groupBy(*group_cols, F.col("_t").alias("class")).agg(
        F.sum("cnt").alias("n_true"),
        F.sum(F.when(F.col("_t") == F.col("_p"), F.col("cnt")).otherwise(0)).alias("correct"))
    pred_side = conf.groupBy(*group_cols, F.col("_p").alias("class")).agg(F.sum("cnt").alias("n_predicted"))
    both = true_side.join(pred_side, [*group_cols, "class"], "full")
    return both.select(*group_cols, "class",
                       F.coalesce("n_true", F.lit(0)).cast("long").alias("n_true"),
                       F.coalesce("n_predicted", F.lit(0)).cast("long").alias("n_predicted"),
                       F.coalesce("correct", F.lit(0)).cast("long").alias("correct"))


def weighted_f1_accuracy(scored: DataFrame, true: str = "Category", pred: str = "predicted",
                         group_cols: list[str] | None = None, weight: str | None = None) -> DataFrame:
    """(group..., n, accuracy, weighted_f1).

    For each true class c: P = correct / predicted as c (0 when none),
    R = correct / n_c, F1 = 2PR / (P + R) (0 when P + R = 0); weighted_f1 is
    the sum of n_c / N * F1 over true classes. Null metrics when N = 0.
    """
    group_cols = group_cols or []
    cls = per_class(confusion(scored, true, pred, group_cols, weight), group_cols).where(F.col("n_true") > 0)
    p = F.coalesce(F.try_divide(F.col("correct"), F.col("n_predicted")), F.lit(0.0))
    r = F.try_divide(F.col("correct"), F.col("n_true"))
    f1 = F.when(p + r > 0, F.try_divide(2 * p * r, p + r)).otherwise(0.0)
    agg = cls.groupBy(*group_cols).agg(
        F.sum("n_true").alias("n"), F.sum("correct").alias("_c"), F.sum(F.col("n_true") * f1).alias("_w"))
    out = agg.select(*group_cols, F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                     F.try_divide(F.col("_c"), F.col("n")).alias("accuracy"),
                     F.try_divide(F.col("_w"), F.col("n")).alias("weighted_f1"))
    return out


def pair_confusion(scored: DataFrame, negative: str | None, positive: str | None,
                   true: str = "Category", pred: str = "predicted",
                   group_cols: list[str] | None = None) -> DataFrame:
    """(group..., tp, tn, fp, fn) between class ``negative`` (0) and ``positive`` (1) only."""
    group_cols = group_cols or []
    t, p = F.col(true), F.col(pred)
    pos = F.lit(positive).cast("string")
    neg = F.lit(negative).cast("string")
    return scored.groupBy(*group_cols).agg(
        F.count_if((t == pos) & (p == pos)).alias("tp"), F.count_if((t == neg) & (p == neg)).alias("tn"),
        F.count_if((t == neg) & (p == pos)).alias("fp"), F.count_if((t == pos) & (p == neg)).alias("fn"))


def pair_scores(counts: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Precision, recall and F1 from pair counts; each null when its denominator is 0."""
    group_cols = group_cols or []
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        *group_cols, "tp", "fp", "fn",
        F.try_divide(tp, tp + fp).alias("precision"), F.try_divide(tp, tp + fn).alias("recall"),
        F.try_divide(tp, tp + (fp + fn) / 2).alias("f1"))


def class_scores(scored: DataFrame, true: str = "Category", pred: str = "predicted",
                 group_cols: list[str] | None = None) -> DataFrame:
    """One-against-rest precision, recall and F1 for every class seen as true or predicted."""
    group_cols = group_cols or []
    cls = per_class(confusion(scored, true, pred, group_cols), group_cols)
    p = F.try_divide(F.col("correct"), F.col("n_predicted"))
    r = F.try_divide(F.col("correct"), F.col("n_true"))
    f1 = F.when(p.isNull() | r.isNull(), F.lit(None)).when(p + r == 0, F.lit(0.0)).otherwise(F.try_divide(2 * p * r, p + r))
    return cls.select(*group_cols, "class", "n_true", "n_predicted", "correct",
                      p.alias("precision"), r.alias("recall"), f1.alias("f1"))


def prediction_distribution(scored: DataFrame, pred: str = "predicted",
                            group_cols: list[str] | None = None) -> DataFrame:
    """Rows per predicted class."""
    group_cols = group_cols or []
    return scored.groupBy(*group_cols, pred).agg(F.count(F.lit(1)).alias("n"))


def metric_rows(scored: DataFrame, negative_col: str, positive_col: str,
                group_cols: list[str], weight: str | None = None) -> DataFrame:
    """Long (group..., metric, value): weighted_f1, accuracy, precision, recall, f1.

    ``negative_col`` and ``positive_col`` hold, per row, the class texts of
    labels 0 and 1 used for the pair figures. A row counts as ``weight`` rows if given.
    """
    wf = weighted_f1_accuracy(scored, group_cols=group_cols, weight=weight)
    n = F.col(weight) if weight else F.lit(1)
    t, p = F.col("Category"), F.col("predicted")
    pos, neg = F.col(positive_col), F.col(negative_col)
    pair = scored.groupBy(*group_cols).agg(
        *(F.sum(F.when((t == true) & (p == pred), n).otherwise(0)).alias(name)
          for name, true, pred in (("tp", pos, pos), ("fp", neg, pos), ("fn", pos, neg))))
    pr = pair_scores(pair, group_cols)
    if not group_cols:
        raise ValueError("metric_rows needs at least one grouping column, such as the model name")
    both = wf.join(pr, group_cols)
    cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                      for m in ["weighted_f1", "accuracy", "precision", "recall", "f1"]])
    return both.select(*group_cols, F.inline(cells))
