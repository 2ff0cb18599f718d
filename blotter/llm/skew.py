"""Joins in which one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key that more rows than this ask for is joined where these rows are.
MOST_ROWS = 10_000


def join_by_demand(rows: DataFrame, one: DataFrame, keys: list[str], demand: str, how: str = "inner",
                   most: int = MOST_ROWS) -> DataFrame:
    """Join ``rows`` to ``one``, which has one row for each key, without a task for any one key.

    ``demand`` names the column of ``one`` that counts the rows of ``rows`` with
    that key. Keys above ``most`` are broadcast, which are at most one for every
    ``most`` rows; all others are joined by a shuffle. ``how`` is inner or left.
    The column ``demand`` is dropped.
    """
    hot = one.where(F.col(demand) > most).drop(demand)
    marked = rows.join(F.broadcast(hot.withColumn("_hot", F.lit(True))), keys, "left")
    found = [name for name in hot.columns if name not in keys]
    near = marked.where("_hot").drop("_hot")
    rest = marked.where("_hot IS NULL").drop("_hot", *found)
    return near.unionByName(rest.join(one.where(F.col(demand) <= most).drop(demand), keys, how))
