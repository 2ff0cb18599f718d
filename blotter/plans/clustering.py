"""Clustering jobs over the located incidents (distinct records with X and Y)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators import cluster as C
from blotter.session import job_dir, new_version, source_tag
from blotter.sources.tables import distinct_records, read_incident_log

K = 39


def located(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record with both coordinates, 0.0 placeholders included."""
    return (distinct_records(read_incident_log(spark, tables_dir))
            .where(F.col("X").isNotNull() & F.col("Y").isNotNull())
            .select("record_id", "X", "Y", "PdDistrict", "Category"))


def location_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """39 k-means centres (seed 0) with the number of points nearest each."""
    return C.kmeans(located(spark, tables_dir), "X", "Y", K, seed=0).centres


def location_minibatch_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """39 mini-batch k-means centres, six points per step, with their sizes."""
    return C.minibatch_kmeans(located(spark, tables_dir), "X", "Y", "record_id", K, 6, seed=0).centres


def location_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every located incident with its k-means cluster (k = 39); sizes and centres are written."""
    result = C.kmeans(located(spark, tables_dir), "X", "Y", K, seed=0)
    out = new_version(job_dir(spark, "location_clustering", source_tag(tables_dir)))
    result.centres.write.parquet(f"{out}/centres")
    result.sizes.write.parquet(f"{out}/sizes")
    return result.assigned.select("record_id", "X", "Y", "cluster")


def cluster_category_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offences in each of 39 k-means clusters: records per category and their share of the cluster."""
    result = C.kmeans(located(spark, tables_dir), "X", "Y", K, seed=0)
    counts = (result.assigned.where(F.col("Category").isNotNull())
              .groupBy("cluster", "Category").agg(F.count("*").alias("n")))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("cluster"))
    return counts.withColumn("share", share).join(result.centres.drop("n"), "cluster").select(
        "cluster", "center_x", "center_y", "Category", "n", "share")


def _sweep(results: list[tuple[str, int, C.Clustering]]) -> DataFrame:
    out = None
    for param, value, res in results:
        part = res.sizes.select(F.lit(param).alias("param"), F.lit(value).alias("value"), "cluster", "n")
        out = part if out is None else out.unionByName(part)
    return out


def _places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct places of the located records with their number of records, kept for several fits."""
    return C.count_places(located(spark, tables_dir), "X", "Y").persist()


def cluster_count_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster sizes of k-means with 10, 20 and 30 clusters (seed 0)."""
    places = _places(spark, tables_dir)
    out = _sweep([("k", k, C.kmeans(places, "X", "Y", k, seed=0, weight="n")) for k in (10, 20, 30)])
    places.unpersist()
    return out


def cluster_seed_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster sizes of 39-cluster k-means started from seeds 0 to 4."""
    places = _places(spark, tables_dir)
    out = _sweep([("seed", s, C.kmeans(places, "X", "Y", K, seed=s, weight="n")) for s in range(5)])
    places.unpersist()
    return out


def minibatch_size_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster sizes of 39-cluster mini-batch k-means with 1 to 5 points per step."""
    pts = located(spark, tables_dir).select("record_id", "X", "Y").persist()
    return _sweep([("batch_size", b, C.minibatch_kmeans(pts, "X", "Y", "record_id", K, b, seed=0))
                   for b in range(1, 6)])


def district_centres(points: DataFrame) -> DataFrame:
    """One row: the mean locations of all districts as an array of (cluster, cx, cy), ids 0, 1, ... in district text order."""
    means = (points.where(F.col("PdDistrict").isNotNull()).groupBy("PdDistrict")
             .agg(F.avg("X").alias("cx"), F.avg("Y").alias("cy")))
    in_order = F.array_sort(F.collect_list(F.struct("PdDistrict", "cx", "cy")))
    return means.select(F.transform(in_order, lambda c, i: F.struct(
        i.alias("cluster"), c["cx"].alias("cx"), c["cy"].alias("cy"))))


def assign_nearest_centre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each located incident's nearest district-mean centre and its distance."""
    pts = located(spark, tables_dir)
    return C.assign(pts, "X", "Y", district_centres(pts)).select("record_id", "cluster", "distance")


ASSIGN_NEAREST_CENTRE_SQL = """
WITH p AS (SELECT DISTINCT record_id, X, Y, PdDistrict FROM incident_log WHERE X IS NOT NULL AND Y IS NOT NULL),
c AS (SELECT CAST(row_number() OVER (ORDER BY PdDistrict) - 1 AS INTEGER) AS cluster, avg(X) AS cx, avg(Y) AS cy
      FROM p WHERE PdDistrict IS NOT NULL GROUP BY PdDistrict),
d AS (SELECT p.record_id, c.cluster, (p.X - c.cx) * (p.X - c.cx) + (p.Y - c.cy) * (p.Y - c.cy) AS d2 FROM p CROSS JOIN c)
SELECT record_id, cluster, sqrt(d2) AS distance FROM d
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY d2, cluster) = 1
"""


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located incidents per assigned cluster."""
    return assign_nearest_centre(spark, tables_dir).groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))


CLUSTER_SIZES_SQL = f"SELECT cluster, count(*) AS n FROM ({ASSIGN_NEAREST_CENTRE_SQL}) GROUP BY cluster"
