"""Feature scaling, frequency codes and chi-squared relevance scores."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.rows import with_row_index


def min_max_scale(df: DataFrame, cols: list[str], suffix: str = "_scaled",
                  group_cols: list[str] | None = None) -> DataFrame:
    """Add ``<col><suffix>`` = (v - min) / (max - min), or 0 when max = min.

    Without ``group_cols`` min and max are scalar subqueries over the whole
    input; with them, each group is scaled on its own.
    """
    group_cols = group_cols or []
    out = df
    for c in cols:
        if group_cols:
            w = Window.partitionBy(*group_cols)
            lo, hi = F.min(c).over(w), F.max(c).over(w)
        else:
            lo = df.select(F.min(c)).scalar()
            hi = df.select(F.max(c)).scalar()
        out = out.withColumn(c + suffix, F.when(hi == lo, F.lit(0.0))
                             .otherwise(F.try_divide(F.col(c) - lo, hi - lo)))
    return out


def frequency_codes(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(column, value, n, code)``: each column's non-null values coded 0, 1, ...

    Codes follow the row count, most frequent first, ties by value in
    code-point order. All columns are unpivoted and ranked in one distributed
    sort; a column's codes are its global numbers minus the count of values of
    the columns sorted before it.
    """
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])))
    counts = long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("n"))
    ranked = with_row_index(counts, [F.col("column"), F.col("n").desc(), F.col("value")], "_i")
    first = ranked.groupBy("column").agg(F.min("_i").alias("_first"))
    return (ranked.join(F.broadcast(first), "column")
            .select("column", "value", "n", (F.col("_i") - F.col("_first")).cast("int").alias("code")))


def chi2_scores(df: DataFrame, features: list[str], label: str,
                group_cols: list[str] | None = None) -> DataFrame:
    """``(group..., feature, score)``: chi-squared statistic of non-negative features.

    For feature f and class c: O_c = sum of f over the class, E_c = n_c / N
    times the sum of f over all rows, score = sum over classes of
    (O_c - E_c)^2 / E_c; null when f sums to 0.
    """
    group_cols = group_cols or []
    long = df.select(*group_cols, F.col(label).alias("_class"), F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("_f")) for f in features])))
    return chi2_from_long(long, group_cols)


def chi2_from_long(long: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Chi-squared scores of rows ``(group..., feature, _class, _f)``.

    Only per-class sums are shuffled (partial aggregation first), so a
    dominant class costs no more than a rare one.
    """
    group_cols = group_cols or []
    return chi2_from_sums(long.groupBy(*group_cols, "feature", "_class").agg(
        F.sum("_f").alias("_o"), F.count(F.lit(1)).alias("_n")), group_cols)


def chi2_from_sums(per_class: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Chi-squared scores of per-class sums and row counts ``(group..., feature, _class, _o, _n)``."""
    group_cols = group_cols or []
    w = Window.partitionBy(*group_cols, "feature")
    total_n, total_f = F.sum("_n").over(w), F.sum("_o").over(w)
    expected = F.try_divide(F.col("_n"), total_n) * total_f
    terms = per_class.select(*group_cols, "feature", total_f.alias("_s"),
                             F.try_divide(F.pow(F.col("_o") - expected, 2), expected).alias("_t"))
    return terms.groupBy(*group_cols, "feature").agg(
        F.when(F.first("_s") == 0, F.lit(None).cast("double")).otherwise(F.sum("_t")).alias("score"))


def select_k_best(scores: DataFrame, k_by_group: dict[str, int], group_col: str = "group") -> DataFrame:
    """Rank features within each group (score descending, nulls last, then name); keep the k best."""
    k = reduce(lambda acc, item: acc.when(F.col(group_col) == item[0], F.lit(item[1])),
               k_by_group.items(), F).otherwise(F.lit(0)) if k_by_group else F.lit(0)
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(
        F.col("score").desc_nulls_last(), F.col("feature")))
    return (scores.withColumn("rank", rank)
            .withColumn("selected", F.col("rank") <= k)
            .select(group_col, "feature", "score", "rank", "selected"))


def code_sums(df: DataFrame, codes: DataFrame, cols: list[str], label: str,
              group_cols: list[str] | None = None) -> DataFrame:
    """Per column and class, the sum of the values' codes and the rows: ``(group..., feature, _class, _o, _n)``.

    ``codes`` is a :func:`frequency_codes` table (with ``group_cols`` when
    codes are per group). Rows are counted by value and class before the codes
    are joined, so a hot value costs one row per class.
    """
    group_cols = group_cols or []
    long = df.select(*group_cols, F.col(label).alias("_class"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in cols])))
    counts = long.groupBy(*group_cols, "feature", "value", "_class").agg(F.count(F.lit(1)).alias("_n"))
    coded = counts.join(codes.select(*group_cols, F.col("column").alias("feature"), "value", "code"),
                        [*group_cols, "feature", "value"])
    return coded.groupBy(*group_cols, "feature", "_class").agg(
        F.sum(F.col("code").cast("double") * F.col("_n")).alias("_o"), F.sum("_n").alias("_n"))
