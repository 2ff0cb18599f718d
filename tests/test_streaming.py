"""Stream jobs: streamed results equal the batch operators, and reruns do not repeat lines."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from blotter.operators.naive_bayes import NaiveBayesModel
from blotter.plans import payloads as P
from blotter.session import latest_version, model_dir
from blotter.sources import payloads as PL
from blotter.sources.tables import read_payload_lines
from blotter.streaming import batch_analysis as BA
from blotter.sources.tables import table_path
from blotter.streaming import jobs as J
from blotter.streaming.runner import run_payload_job, stream_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ingest_equals_batch_decoding_and_is_idempotent(spark, odd):
    recs = J.payload_ingest(spark, odd)
    want = PL.ingest_records(read_payload_lines(spark, odd))
    assert _rows(recs) == _rows(want)
    again = J.payload_ingest(spark, odd)
    assert again.count() == recs.count()
    assert again.groupBy("line_id", "position").count().where("count > 1").count() == 0
    rej = J.payload_rejects(spark, odd)
    assert _rows(rej) == _rows(PL.rejects(read_payload_lines(spark, odd)))


def test_batch_counts(spark, odd):
    got = {r["line_id"]: (r["n_records"], r["n_rejected"]) for r in J.stream_batch_counts(spark, odd).collect()}
    recs = P.bind_fields(spark, odd)
    want = {r["line_id"]: r["count"] for r in recs.groupBy("line_id").count().collect()}
    assert {k: v[0] for k, v in got.items()} == want


def test_category_and_description_counts(spark, odd):
    got = _rows(J.stream_batch_category_counts(spark, odd))
    recs = PL.ingest_records(read_payload_lines(spark, odd))
    assert got == _rows(BA.category_counts(recs))
    top = J.stream_batch_top_descriptions(spark, odd)
    assert top.groupBy("line_id").agg(F.max("rank").alias("m")).where("m > 20").count() == 0


def test_feature_and_categorical_scores(spark, odd):
    fs = J.stream_batch_feature_scores(spark, odd)
    assert set(r["feature"] for r in fs.collect()) <= {"X", "Y"}
    cs = J.stream_batch_categorical_scores(spark, odd)
    assert set(r["feature"] for r in cs.collect()) <= {"DayOfWeek", "PdDistrict", "Resolution", "Address"}


def test_naive_bayes_metrics_and_saved_model(spark, odd):
    m = J.stream_batch_naive_bayes_metrics(spark, odd).collect()
    assert m and all(0 <= r["accuracy"] <= 1 and r["n_train"] + r["n_test"] == r["batch_size"] for r in m)
    scored = J.score_payloads_with_saved_model(spark, odd)
    assert scored.count() == J.payload_ingest(spark, odd).count()
    assert scored.where(F.col("predicted").isNull()).count() == 0


def test_cluster_sizes_sum_to_points(spark, sf0001):
    sizes = J.stream_batch_cluster_sizes(spark, sf0001)
    recs = J.payload_ingest(spark, sf0001).where(F.col("X").isNotNull() & F.col("Y").isNotNull())
    want = {r["line_id"]: r["count"] for r in recs.groupBy("line_id").count().collect()}
    got = {r["line_id"]: r["s"] for r in sizes.groupBy("line_id").agg(F.sum("n").alias("s")).collect()}
    assert got == want
    assert sizes.where(F.col("n") <= 0).count() == 0


def test_restart_picks_up_new_files_without_repeating(spark, odd):
    lines = read_payload_lines(spark, odd).orderBy("line_id").collect()
    half = len(lines) // 2
    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = os.path.join(tables, "payload_lines.parquet")
    schema = read_payload_lines(spark, odd).schema
    spark.createDataFrame(lines[:half], schema).coalesce(1).write.mode("append").parquet(folder)
    first = J.payload_ingest(spark, tables).select("line_id").distinct().count()
    spark.createDataFrame(lines[half:], schema).coalesce(1).write.mode("append").parquet(folder)
    recs = J.payload_ingest(spark, tables)
    want = PL.ingest_records(read_payload_lines(spark, odd))
    assert first < want.select("line_id").distinct().count()
    assert _rows(recs) == _rows(want)
    assert recs.groupBy("line_id", "position").count().where("count > 1").count() == 0


def test_cluster_sweep_laws(spark):
    # Made-up points: two lines, one with only three distinct locations.
    rows = [(1, i, float(i % 9), float(i % 4)) for i in range(60)] + [(2, i, float(i % 3), 1.0) for i in range(12)]
    recs = spark.createDataFrame(rows, "line_id long, position int, X double, Y double")
    got = BA.cluster_sweeps(recs).collect()
    points = {1: 60, 2: 12}
    distinct = {1: len({(i % 9, i % 4) for i in range(60)}), 2: 3}
    combos = {}
    for r in got:
        combos.setdefault((r["line_id"], r["param"], r["value"]), []).append(r)
    assert len(combos) == 2 * 13
    for (line, param, value), rs in combos.items():
        k = value if param == "k" else 39
        assert sum(r["n"] for r in rs) == points[line]
        assert all(r["n"] > 0 for r in rs)
        assert len(rs) <= min(k, distinct[line])
        assert sorted(r["cluster"] for r in rs) == list(range(len(rs)))


def test_naive_bayes_report_agrees_with_metrics_and_saves_models(spark, sf0001):
    rows = J.stream_batch_naive_bayes_report(spark, sf0001).collect()
    assert {r["metric"] for r in rows} == {"accuracy", "weighted_f1", "precision", "recall", "f1"}
    assert all(r["value"] is None or 0.0 <= r["value"] <= 1.0 for r in rows)
    nb = {r["line_id"]: r for r in J.stream_batch_naive_bayes_metrics(spark, sf0001).collect()}
    for r in rows:
        if r["metric"] in ("accuracy", "weighted_f1"):
            assert abs(r["value"] - nb[r["line_id"]][r["metric"]]) < 1e-12
            assert r["batch_size"] == nb[r["line_id"]]["batch_size"]
    saved = latest_version(spark, model_dir(spark, sf0001, "batch_naive_bayes"), "params")
    lines = NaiveBayesModel.load(spark, saved).summary.select("line_id").collect()
    assert {r["line_id"] for r in lines} == {r["line_id"] for r in rows}


def test_failed_batch_is_rewritten_once_on_restart(spark, odd):
    root = stream_dir(spark, "flaky_ingest", table_path(odd, "payload_lines"))
    calls = {"n": 0}

    def flaky(batch, epoch_id, hold):
        calls["n"] += 1
        if calls["n"] == 1:
            # Write part of the epoch's output, then fail as a lost executor would.
            PL.ingest_records(batch).limit(10).write.mode("overwrite").parquet(
                os.path.join(root, "records", f"epoch={epoch_id}"))
            raise RuntimeError("simulated failure")
        return {"records": PL.ingest_records(batch)}

    with pytest.raises(Exception):
        run_payload_job(spark, odd, "flaky_ingest", flaky, {"records": J.RECORDS})
    out = run_payload_job(spark, odd, "flaky_ingest", flaky, {"records": J.RECORDS})["records"]
    want = PL.ingest_records(read_payload_lines(spark, odd))
    assert _rows(out) == _rows(want)


def test_stream_reads_few_long_lines_at_a_time(spark, odd):
    key, seen = "spark.sql.parquet.columnarReaderBatchSize", []
    before = spark.conf.get(key)

    def fn(batch, epoch_id, hold):
        seen.append(batch.sparkSession.conf.get(key))
        return {"lines": batch.select("line_id")}
    lines = run_payload_job(spark, odd, "few_lines", fn, {"lines": J._schema("line_id bigint")})["lines"]
    assert lines.count() == read_payload_lines(spark, odd).count()
    assert set(seen) == {"32"} and spark.conf.get(key) == before


def test_records_are_decoded_before_several_steps_read_them(spark, odd):
    """The steps find the records in the cache and so don't decode the lines once each."""
    def cached():
        return {info.id() for info in spark.sparkContext._jsc.sc().getRDDStorageInfo() if info.numCachedPartitions()}

    before, found = cached(), []

    def compute(records, lines, hold):
        found.append(cached() - before)
        return records.groupBy("line_id").count()

    assert J._per_line(spark, odd, "decoded_once", "line_id bigint, count bigint", compute).count() > 0
    assert found and all(found)
