"""Spatial clustering of incident locations.

Full-batch k-means starts as MLlib's (k-means|| start and the first Lloyd
iterations) over the distinct places, each weighted by its points. It then
goes on until no point changes its centre; places far from any border can't
change while centres move little, so most iterations touch only the others. Mini-batch k-means draws all of its small per-step samples
in one bounded top-k pass and updates the k centres on the driver; every
point is then assigned on the executors. Per-group k-means (one model per
stream batch, each batch bounded in size) runs each group's iterations in one
pandas call, with the groups spread over tasks. Nearest-centre assignment
compares a point with the (at most k) centres inside the row, so no pairs
are emitted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class Clustering:
    """Final assignment of points (with ``cluster``), centres and sizes."""

    assigned: DataFrame
    centres: DataFrame
    sizes: DataFrame


def _dist2(x: Column, y: Column, cx: Column, cy: Column) -> Column:
    dx, dy = x - cx, y - cy
    return dx * dx + dy * dy


def nearest(x: Column, y: Column, centres: Column) -> Column:
    """Struct (cluster, d2) of the nearest centre in an array of (cluster, cx, cy), ties to the lower id.

    ``centres`` must be sorted by cluster id.
    """
    start = F.struct(F.lit(-1).alias("cluster"), F.lit(float("inf")).alias("d2"))
    return F.aggregate(
        centres, start,
        lambda acc, c: F.when(_dist2(x, y, c["cx"], c["cy"]) < acc["d2"],
                              F.struct(c["cluster"].cast("int").alias("cluster"),
                                       _dist2(x, y, c["cx"], c["cy"]).alias("d2")))
        .otherwise(acc))


def centre_literal(rows: list[tuple[int, float, float]]) -> Column:
    """A literal, id-sorted array of (cluster, cx, cy)."""
    return F.array(*[F.struct(F.lit(int(i)).alias("cluster"), F.lit(float(cx)).alias("cx"),
                              F.lit(float(cy)).alias("cy"))
                     for i, cx, cy in sorted(rows)])


def assign(points: DataFrame, x: str, y: str, centres: list[tuple[int, float, float]] | DataFrame) -> DataFrame:
    """Add ``cluster`` and ``distance`` to the nearest of the given centres.

    ``centres`` is a list, or a single row whose only column is an array of
    (cluster, cx, cy) sorted by cluster.
    """
    if isinstance(centres, DataFrame):
        points = points.crossJoin(centres.toDF("_centres"))
        near = nearest(F.col(x), F.col(y), F.col("_centres"))
    else:
        centres = sorted(centres)
        d2 = F.array(*[_dist2(F.col(x), F.col(y), F.lit(float(cx)), F.lit(float(cy))) for _, cx, cy in centres])
        ids = F.array(*[F.lit(int(i)) for i, _, _ in centres])
        near = F.struct(F.element_at(ids, F.array_position(d2, F.array_min(d2)).cast("int")).alias("cluster"),
                        F.array_min(d2).alias("d2"))
    return (points.withColumn("_near", near)
            .withColumn("cluster", F.col("_near")["cluster"])
            .withColumn("distance", F.sqrt(F.col("_near")["d2"])).drop("_near", "_centres"))


def _finish(assigned: DataFrame, x: str, y: str, group_cols: list[str],
            used: list[tuple[int, float, float]] | None = None) -> Clustering:
    """Drop empty centres, renumber the rest densely in id order and compute their sizes.

    A centre is the mean of its points, or the one in ``used`` by which they were assigned.
    """
    stats = assigned.groupBy(*group_cols, "cluster").agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("center_x"), F.avg(y).alias("center_y"))
    if used:
        place = F.element_at(centre_literal(used), F.col("cluster") + 1)
        stats = stats.withColumns({"center_x": place["cx"], "center_y": place["cy"]})
    dense = F.row_number().over(Window.partitionBy(*group_cols).orderBy("cluster")) - 1
    renumber = stats.withColumn("_new", dense.cast("int"))
    mapping = renumber.select(*group_cols, "cluster", "_new")
    out = (assigned.join(F.broadcast(mapping) if not group_cols else mapping, [*group_cols, "cluster"])
           .drop("cluster").withColumnRenamed("_new", "cluster"))
    centres = renumber.select(*group_cols, F.col("_new").alias("cluster"), "center_x", "center_y", "n")
    return Clustering(out, centres, centres.select(*group_cols, "cluster", "n"))


def count_places(points: DataFrame, x: str, y: str, weight: str | None = None) -> DataFrame:
    """(x, y, n): the distinct places and how many points each has, or their summed ``weight``."""
    return points.groupBy(x, y).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("n"))


def kmeans(points: DataFrame, x: str, y: str, k: int, seed: int = 0, max_iter: int = 20,
           weight: str | None = None) -> Clustering:
    """Full-batch k-means, run to convergence; empty centres are dropped.

    MLlib does up to ``max_iter`` iterations; more follow from where it stopped
    until no point changes its centre. A row counts as ``weight`` points if given.
    """
    places = count_places(points, x, y, weight).persist()
    try:
        vec = VectorAssembler(inputCols=[x, y], outputCol="_xy").transform(places)
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="_xy",
                       predictionCol="cluster", weightCol="n").fit(vec)
        centres, n = _settle(places.toDF("x", "y", "n"), np.array(model.clusterCenters(), dtype=float))
    finally:
        places.unpersist()
    found = [(i, float(cx), float(cy), int(m)) for i, ((cx, cy), m) in enumerate(zip(centres[n > 0], n[n > 0]))]
    table = points.sparkSession.createDataFrame(found, "cluster int, center_x double, center_y double, n long")
    assigned = assign(points, x, y, [row[:3] for row in found]).drop("distance")
    return Clustering(assigned, table, table.select("cluster", "n"))


# So many places next to a border between clusters are brought to the driver at most.
BORDER_PLACES = 200_000


def _settle(places: DataFrame, centres: np.ndarray, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Lloyd iterations over places (x, y, n) until none changes its centre: centres and their points.

    A place whose second nearest centre is farther than its nearest by a gap keeps
    its centre as long as no centre has moved by half the gap. Each pass over all
    places sums up those with a wide gap by centre; iterations then need only the
    at most ``most`` others, until a centre has moved too far for that.
    """
    most = BORDER_PLACES if most is None else most
    k, few = len(centres), places.count() <= most
    while True:
        near = places.mapInPandas(_gaps(centres), "x double, y double, n long, cluster int, gap double").persist()
        gap = float("inf") if few else _widest_gap(near, most)
        inner_n, inner_sum = np.zeros(k), np.zeros((k, 2))
        if not few:
            for c, n, sx, sy in (near.where(F.col("gap") > gap).groupBy("cluster")
                                 .agg(F.sum("n"), F.sum(F.col("n") * F.col("x")), F.sum(F.col("n") * F.col("y"))).collect()):
                inner_n[c], inner_sum[c] = n, (sx, sy)
        border = near.where(F.col("gap") <= gap).select("x", "y", "n", "cluster").toArrow()
        near.unpersist()
        x, y, n, label = (border[name].to_numpy() for name in border.column_names)
        began = centres
        while True:
            total = inner_n + np.bincount(label, n, k)
            sums = inner_sum + np.stack([np.bincount(label, n * x, k), np.bincount(label, n * y, k)], axis=1)
            new = np.where(total[:, None] > 0, sums / np.maximum(total, 1)[:, None], centres)
            still = np.abs(new - centres).max() <= 1e-12 * np.abs(new).max()
            centres = new
            if still:
                return centres, total
            if np.sqrt(((centres - began) ** 2).sum(axis=1)).max() >= gap / 2:
                break
            best, now = np.full(len(x), np.inf), np.zeros(len(x), dtype=np.int64)
            for i, (cx, cy) in enumerate(centres):
                d2 = (x - cx) ** 2 + (y - cy) ** 2
                closer = d2 < best
                best[closer], now[closer] = d2[closer], i
            if np.array_equal(now, label):
                return centres, total
            label = now


def _gaps(centres: np.ndarray):
    """For ``mapInPandas``: each place's nearest centre and how much farther the second nearest is."""
    def measure(batches):
        for pdf in batches:
            d2 = np.full((len(pdf), len(centres) + 1), np.inf)
            for i, (cx, cy) in enumerate(centres):
                d2[:, i] = (pdf["x"] - cx) ** 2 + (pdf["y"] - cy) ** 2
            two = np.sqrt(np.partition(d2, 1, axis=1)[:, :2])
            yield pdf.assign(cluster=d2.argmin(axis=1).astype("int32"), gap=two[:, 1] - two[:, 0])
    return measure


def _widest_gap(near: DataFrame, most: int) -> float:
    """The widest gap, to an eighth of a power of two, that at most ``most`` places stay within; below 0 if none."""
    step = F.coalesce(F.floor(F.log2("gap") * 8), F.lit(-10_000))
    gap, seen = -1.0, 0
    for power, n in sorted(near.groupBy(step).agg(F.count(F.lit(1))).collect()):
        seen += n
        if seen > most:
            break
        gap = 2.0 ** ((power + 1) / 8) * (1 - 1e-9)
    return gap


def minibatch_kmeans(points: DataFrame, x: str, y: str, key: str, k: int, batch_size: int,
                     seed: int = 0, steps: int = 200) -> Clustering:
    """Mini-batch k-means (Sculley 2010) with a seeded start of k distinct points.

    All ``steps`` samples of ``batch_size`` points are drawn in one top-k
    pass ordered by a seeded hash of the key (steps * batch_size rows reach
    the driver). Each step assigns its points to the nearest centre and moves
    each centre c with m new points summing to S to (c v + S) / (v + m),
    v += m. All points are then assigned on the executors.
    """
    distinct_xy = points.select(x, y).distinct()
    start = (distinct_xy.orderBy(F.xxhash64(F.lit(seed), x, y)).limit(k).collect())
    centres = np.array([[r[0], r[1]] for r in start], dtype=float)
    draws = (points.select(x, y, F.xxhash64(F.lit(seed + 1), key).alias("_h"), key)
             .orderBy("_h", key).limit(steps * batch_size).collect())
    sample = np.array([[r[0], r[1]] for r in draws], dtype=float)
    counts = np.zeros(len(centres))
    for i in range(0, len(sample), batch_size):
        batch = sample[i:i + batch_size]
        if len(centres) == 0 or len(batch) == 0:
            break
        d2 = ((batch[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        nearest_idx = d2.argmin(axis=1)
        for c in np.unique(nearest_idx):
            members = batch[nearest_idx == c]
            m = len(members)
            centres[c] = (centres[c] * counts[c] + members.sum(axis=0)) / (counts[c] + m)
            counts[c] += m
    used = [(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)]
    return _finish(assign(points, x, y, used).drop("distance"), x, y, [], used)


def local_kmeans():
    """Numpy k-means routines for one small group of points: ``(lloyd, minibatch)``.

    ``lloyd(points, k, seed)`` runs Lloyd's iterations from k distinct points
    drawn with ``seed`` until the assignment is stable; ``minibatch(points, k,
    batch_size, seed)`` runs mini-batch updates (centre = (centre v + S) /
    (v + m), v += m) from the same kind of start. Both return dense cluster
    ids 0.. of the points' nearest final centres, so empty centres vanish.
    They are built inside this function so that they ship to Python workers
    by value.
    """
    def nearest(points, centres):
        return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)

    def start(points, k, rng):
        uniq = np.unique(points, axis=0)
        return uniq[rng.permutation(len(uniq))[:k]].copy()

    def lloyd(points, k, seed, max_iter=300):
        centres = start(points, k, np.random.default_rng(seed))
        for _ in range(max_iter):
            labels = nearest(points, centres)
            used = np.unique(labels)
            new = np.array([points[labels == c].mean(axis=0) for c in used])
            if len(used) == len(centres) and np.array_equal(new, centres):
                break
            centres = new
        return np.unique(nearest(points, centres), return_inverse=True)[1]

    def minibatch(points, k, batch_size, seed, steps=200):
        rng = np.random.default_rng(seed)
        centres = start(points, k, rng)
        counts = np.zeros(len(centres))
        for _ in range(steps):
            batch = points[rng.integers(0, len(points), size=batch_size)]
            near = nearest(batch, centres)
            for c in np.unique(near):
                members = batch[near == c]
                centres[c] = (centres[c] * counts[c] + members.sum(axis=0)) / (counts[c] + len(members))
                counts[c] += len(members)
        return np.unique(nearest(points, centres), return_inverse=True)[1]

    return lloyd, minibatch


def grouped_kmeans(points: DataFrame, x: str, y: str, group_cols: list[str], k: int,
                   seed: int = 0, max_iter: int = 300) -> Clustering:
    """Independent k-means per group (for example one model per stream batch).

    Each group must be small enough for one task (a payload line holds at
    most a thousand records): its points go to one pandas call running
    :func:`local_kmeans`'s Lloyd iterations. Spark spreads the groups over
    tasks.
    """
    cols = points.columns
    schema = points.select(*cols, F.lit(0).cast("int").alias("cluster")).schema
    lloyd, _ = local_kmeans()

    def fit(pdf):
        pts = pdf[[x, y]].to_numpy(dtype=float)
        return pdf.assign(cluster=lloyd(pts, k, seed, max_iter).astype("int32"))

    assigned = points.groupBy(*group_cols).applyInPandas(fit, schema)
    stats = assigned.groupBy(*group_cols, "cluster").agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("center_x"), F.avg(y).alias("center_y"))
    centres = stats.select(*group_cols, "cluster", "center_x", "center_y", "n")
    return Clustering(assigned, centres, centres.select(*group_cols, "cluster", "n"))
