"""Profiling operators: sizes, summaries, frequencies, shares, crosstabs.

Every operator is one or two aggregations with partial (map-side) combining,
so a hot value costs one pre-aggregated row per partition in the shuffle.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.rows import with_row_index, with_running_sum
from blotter.session import ensure_checkpoint_dir


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` and ``n_columns``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.lit(len(df.columns)).cast("int").alias("n_columns"))


def value_counts(df: DataFrame, col: str, dropna: bool = True) -> DataFrame:
    """Rows per exact value of ``col`` as ``(col, n)``; null is a group unless ``dropna``."""
    src = df.where(F.col(col).isNotNull()) if dropna else df
    return src.groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def _count_order(col: str) -> list[Column]:
    return [F.col("n").desc(), F.col(col).asc_nulls_last()]


def ranked_counts(df: DataFrame, col: str, dropna: bool = True) -> DataFrame:
    """``(col, n, rank)``: rank 1 is the most frequent, ties by value, null last."""
    counts = value_counts(df, col, dropna)
    return (with_row_index(counts, _count_order(col), "rank")
            .select(col, "n", F.col("rank").cast("int").alias("rank")))


def top_values(df: DataFrame, col: str, k: int, dropna: bool = True) -> DataFrame:
    """The ``k`` most frequent values of ``col`` as ``(col, n, rank)``."""
    top = value_counts(df, col, dropna).orderBy(*_count_order(col)).limit(k)
    return top.select(col, "n", F.row_number().over(Window.orderBy(*_count_order(col))).alias("rank"))


def with_share(counts: DataFrame, n_col: str = "n", name: str = "share") -> DataFrame:
    """Add ``n / sum(n)``; the total is a scalar subquery broadcast to all tasks."""
    total = counts.select(F.sum(n_col)).scalar()
    return counts.withColumn(name, F.try_divide(F.col(n_col), total))


def counts_by_month(df: DataFrame, ts: str) -> DataFrame:
    """Rows per month of year (1-12) of ``ts``, all years pooled; null times left out."""
    return (df.where(F.col(ts).isNotNull())
            .groupBy(F.month(ts).alias("month"))
            .agg(F.count(F.lit(1)).alias("n")))


def crosstab(df: DataFrame, row: str, col: str, count_col: str | None = None) -> DataFrame:
    """Complete ``(row, col, n)`` grid of counts, zeros included; nulls left out.

    The counts are stored once; the grid pairs their distinct values, so its size
    is that of the result. With ``count_col`` the input is already counted per
    (row, col) and is summed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    measure = F.sum(count_col) if count_col else F.count(F.lit(1))
    counts = (df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
              .groupBy(row, col).agg(measure.alias("n")).checkpoint())
    grid = counts.select(row).distinct().crossJoin(counts.select(col).distinct())
    return grid.join(counts, [row, col], "left").select(row, col, F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def crosstab_shares(grid: DataFrame, row: str, n_col: str = "n") -> DataFrame:
    """Add each cell's share of its ``row`` total to a long crosstab."""
    total = F.sum(n_col).over(Window.partitionBy(row))
    return grid.withColumn("share", F.coalesce(F.try_divide(F.col(n_col), total), F.lit(0.0)))


def null_counts(df: DataFrame) -> DataFrame:
    """``(column, position, n_null, n_rows)`` for every column, in table order."""
    aggs = [F.count_if(F.col(c).isNull()).alias(f"_null{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    cells = F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(i + 1).alias("position"),
                 F.col(f"_null{i}").alias("n_null"))
        for i, c in enumerate(df.columns)])
    return wide.select(F.inline(cells), "n_rows")


def preview(df: DataFrame, n: int, order_by: list[Column | str]) -> DataFrame:
    """The first ``n`` rows by ``order_by`` with ``row_number`` 1 .. n."""
    first = df.orderBy(*order_by).limit(n)
    return first.select(F.row_number().over(Window.orderBy(*order_by)).alias("row_number"), *df.columns)


def exact_quantiles(df: DataFrame, col: str, probs: list[float]) -> DataFrame:
    """``(p, value)``: linearly interpolated quantiles of the non-null ``col``.

    For p the value sits at 0-based position (n - 1) p of the sorted values.
    Values are first counted per distinct value (map-side combined), the
    distinct values get running counts in sorted order, and only the few rows
    covering the wanted positions are read back. No task holds more than one
    range partition of distinct values.
    """
    counts = (df.where(F.col(col).isNotNull())
              .groupBy(F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("c")))
    n = counts.agg(F.sum("c")).first()[0] or 0
    spark = df.sparkSession
    if n == 0:
        return spark.createDataFrame([(float(p), None) for p in probs], "p double, value double")
    cum = with_running_sum(counts, [F.col("v")], "c", "_hi").withColumn("_lo", F.col("_hi") - F.col("c"))
    spots = []
    for p in probs:
        pos = (n - 1) * p
        spots.append((p, pos, math.floor(pos), math.ceil(pos)))
    ranks = sorted({r for _, _, lo, hi in spots for r in (lo, hi)})
    covers = lambda r: (F.col("_lo") <= r) & (F.lit(r) < F.col("_hi"))
    wanted = cum.where(reduce(lambda a, b: a | b, [covers(r) for r in ranks]))
    at = wanted.agg(*[F.max(F.when(covers(r), F.col("v"))).alias(f"r{r}") for r in ranks])
    cells = F.array(*[
        F.struct(F.lit(float(p)).alias("p"),
                 (F.col(f"r{lo}") + F.lit(pos - lo) * (F.col(f"r{hi}") - F.col(f"r{lo}"))).alias("value"))
        for p, pos, lo, hi in spots])
    return at.select(F.inline(cells))


def describe(df: DataFrame, cols: list[str], exact: bool = True,
             accuracy: int = 10_000) -> DataFrame:
    """``(column, statistic, value)``: count, mean, std, min, 25%, 50%, 75%, max.

    ``std`` is the sample standard deviation. With ``exact`` the quartiles
    are interpolated from the sorted values; otherwise they come from
    ``percentile_approx`` with relative rank error 1 / ``accuracy``, which
    needs a single pass and bounded memory.
    """
    probs = [0.25, 0.5, 0.75]
    names = ["25%", "50%", "75%"]
    aggs = []
    for c in cols:
        x = F.col(c)
        aggs += [F.count(x).cast("double").alias(f"{c}|count"), F.avg(x).alias(f"{c}|mean"),
                 F.stddev_samp(x).alias(f"{c}|std"), F.min(x).cast("double").alias(f"{c}|min"),
                 F.max(x).cast("double").alias(f"{c}|max")]
        if not exact:
            aggs.append(F.percentile_approx(x, probs, accuracy).alias(f"{c}|q"))
    wide = df.agg(*aggs)
    cells = []
    for c in cols:
        for stat in ["count", "mean", "std", "min", "max"]:
            cells.append(F.struct(F.lit(c).alias("column"), F.lit(stat).alias("statistic"),
                                  F.col(f"`{c}|{stat}`").alias("value")))
        if not exact:
            for i, name in enumerate(names):
                cells.append(F.struct(F.lit(c).alias("column"), F.lit(name).alias("statistic"),
                                      F.col(f"`{c}|q`")[i].cast("double").alias("value")))
    out = wide.select(F.inline(F.array(*cells)))
    if exact:
        for c in cols:
            q = exact_quantiles(df, c, probs).select(
                F.lit(c).alias("column"),
                F.when(F.col("p") == 0.25, "25%").when(F.col("p") == 0.5, "50%")
                .otherwise("75%").alias("statistic"), "value")
            out = out.unionByName(q)
    return out


def grouped_counts(df: DataFrame, sets: dict[str, list[str]]) -> DataFrame:
    """Row counts for several groupings in one scan and one shuffle.

    ``sets`` maps a name to the columns of one grouping. The result has one
    column per distinct grouping column, ``grouping`` (the set's name) and
    ``n``; a column outside its row's grouping is null. Null values inside a
    grouping form their own group, as in ``groupBy``.
    """
    cols = list(dict.fromkeys(c for group in sets.values() for c in group))
    gid = F.col("_gid")
    named = None
    for name, group in sets.items():
        bits = sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in group)
        named = (F.when(gid == bits, F.lit(name)) if named is None else named.when(gid == bits, F.lit(name)))
    counts = df.groupingSets([[F.col(c) for c in group] for group in sets.values()], *cols).agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id(*cols).alias("_gid"))
    return counts.withColumn("grouping", named).drop("_gid")
