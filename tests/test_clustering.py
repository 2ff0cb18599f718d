"""Clustering jobs: assignments against SQL, k-means laws checked by brute force."""

from __future__ import annotations

import numpy as np
import pytest

from blotter.operators import cluster as C
from blotter.plans import clustering as J
from blotter.session import job_dir, source_tag
from tests.compare import assert_same


@pytest.mark.parametrize("name", ["assign_nearest_centre", "cluster_sizes"])
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(J, name)(spark, odd), getattr(J, name.upper() + "_SQL"), odd)


def _check_laws(points: np.ndarray, assigned: np.ndarray, centres: dict, k: int, means: bool):
    assert len(centres) <= min(k, len(np.unique(points, axis=0)))
    cent = np.array([centres[i] for i in sorted(centres)])
    d2 = ((points[:, None, :] - cent[None, :, :]) ** 2).sum(axis=2)
    best = d2.min(axis=1)
    mine = d2[np.arange(len(points)), assigned]
    assert np.allclose(mine, best, rtol=1e-9, atol=1e-12)
    for c in sorted(centres):
        members = points[assigned == c]
        assert len(members) > 0
        if means:
            assert np.allclose(members.mean(axis=0), centres[c], rtol=1e-6)


@pytest.mark.parametrize("max_iter", [1, 300])
def test_location_clustering_laws(spark, sf0001, max_iter):
    pts = J.located(spark, sf0001)
    res = C.kmeans(pts, "X", "Y", 39, seed=0, max_iter=max_iter)
    rows = res.assigned.select("X", "Y", "cluster").collect()
    centres = {r["cluster"]: (r["center_x"], r["center_y"]) for r in res.centres.collect()}
    points = np.array([[r["X"], r["Y"]] for r in rows])
    _check_laws(points, np.array([r["cluster"] for r in rows]), centres, 39, means=True)
    assert sum(r["n"] for r in res.sizes.collect()) == pts.count()


def test_minibatch_laws(spark, sf0001):
    pts = J.located(spark, sf0001)
    res = C.minibatch_kmeans(pts, "X", "Y", "record_id", 39, 3, seed=0)
    rows = res.assigned.select("X", "Y", "cluster").collect()
    centres = {r["cluster"]: (r["center_x"], r["center_y"]) for r in res.centres.collect()}
    sizes = {r["cluster"]: r["n"] for r in res.sizes.collect()}
    places, ids = np.array(list(centres.values())), list(centres)
    near = [ids[((places - [r["X"], r["Y"]]) ** 2).sum(axis=1).argmin()] for r in rows]
    assert {c: near.count(c) for c in centres} == sizes
    assert sum(r["n"] for r in res.sizes.collect()) == pts.count()
    assert len(centres) <= 39 and min(r["n"] for r in res.sizes.collect()) > 0


def test_grouped_kmeans_laws_and_few_points(spark):
    rows = [(g, float(i % 7), float(i % 3)) for g in (1, 2) for i in range(40)]
    rows += [(3, 1.0, 1.0), (3, 1.0, 1.0), (3, 2.0, 2.0)]
    df = spark.createDataFrame(rows, "g long, X double, Y double")
    res = C.grouped_kmeans(df, "X", "Y", ["g"], 4, seed=0)
    got = res.assigned.collect()
    cents = res.centres.collect()
    for g in (1, 2, 3):
        pts = np.array([[r["X"], r["Y"]] for r in got if r["g"] == g])
        lab = np.array([r["cluster"] for r in got if r["g"] == g])
        cen = {r["cluster"]: (r["center_x"], r["center_y"]) for r in cents if r["g"] == g}
        _check_laws(pts, lab, cen, 4, means=True)
    assert len([c for c in cents if c["g"] == 3]) == 2


def test_two_distinct_points_give_two_centres(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 0.0), (3, 1.0, 1.0)], "record_id long, X double, Y double")
    assert C.kmeans(df, "X", "Y", 39).centres.count() == 2


def test_few_places_near_borders_reach_the_driver(spark):
    rng = np.random.default_rng(1)
    points = np.round(rng.normal(size=(20_000, 2)), 3)
    places = C.count_places(spark.createDataFrame(points.tolist(), "X double, Y double"), "X", "Y").toDF("x", "y", "n")
    centres, n = C._settle(places, points[:12].copy(), most=2_000)
    whole, m = C._settle(places, points[:12].copy())
    assert np.allclose(centres, whole, atol=1e-9) and np.array_equal(n, m) and n.sum() == len(points)
    nearest = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    assert np.allclose([points[nearest == c].mean(axis=0) for c in range(12)], centres, atol=1e-9)


def test_weights_count_as_points(spark):
    df = spark.createDataFrame([(0.0, 0.0, 3), (1.0, 0.0, 1), (9.0, 9.0, 2)], "X double, Y double, n long")
    rows = C.kmeans(df, "X", "Y", 2, weight="n").centres.collect()
    assert sorted((r.center_x, r.n) for r in rows) == [(0.25, 4), (9.0, 2)]


def test_clustering_writes_the_sizes_of_its_clusters(spark, sf0001):
    counted = dict(J.location_clustering(spark, sf0001).groupBy("cluster").count().collect())
    folder = job_dir(spark, "location_clustering", source_tag(sf0001))
    sizes = dict(spark.read.parquet(f"{folder}/*/sizes").distinct().collect())
    assert counted == sizes and sorted(sizes) == list(range(len(sizes)))


def test_cluster_count_sweep_counts_every_point(spark, sf0001):
    rows = J.cluster_count_sweep(spark, sf0001).collect()
    total = J.located(spark, sf0001).count()
    assert {k: sum(r.n for r in rows if r.value == k) for k in (10, 20, 30)} == dict.fromkeys((10, 20, 30), total)
    assert all(r.n > 0 and r.cluster < r.value for r in rows)


def test_centres_are_the_means_of_all_their_points(spark, sf0001):
    rows, pts = J.location_kmeans(spark, sf0001).collect(), J.located(spark, sf0001)
    x, y = pts.agg({"X": "sum", "Y": "sum"}).select("sum(X)", "sum(Y)").first()
    assert np.allclose([sum(r.n * r.center_x for r in rows), sum(r.n * r.center_y for r in rows)], [x, y], rtol=1e-9)


def test_each_pass_measures_every_place_once(spark, monkeypatch):
    measured, passes, gaps = spark.sparkContext.accumulator(0), [], C._gaps

    def counted(centres):
        passes.append(1)
        measure = gaps(centres)

        def count(batches):
            for places in measure(batches):
                measured.add(len(places))
                yield places
        return count

    monkeypatch.setattr(C, "_gaps", counted)
    places = spark.range(900).selectExpr("CAST(id % 30 AS DOUBLE) AS x", "CAST(id DIV 30 AS DOUBLE) AS y", "1L AS n")
    C._settle(places, np.array([[3.0, 4.0], [20.0, 9.0], [11.0, 25.0]]), most=200)
    assert measured.value == 900 * len(passes)
