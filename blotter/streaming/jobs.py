"""Stream jobs over the payload lines; each takes ``(spark, tables_dir)``.

Each job reads ``payload_lines`` as a stream, decodes every micro-batch into
incident records and writes its per-line results keyed by epoch, so reruns
and restarts resume from the checkpoint without losing or repeating lines.
Each payload line is one analysis batch: results are computed per
``line_id`` inside the micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.operators import evaluate as EV
from blotter.operators import line_models as LM
from blotter.operators import naive_bayes as NB
from blotter.operators.incidents import combine_incidents
from blotter.plans.models import fit_naive_bayes, labelled_records
from blotter.plans.tuning import NAIVE_BAYES_SMOOTHING, smoothing_sweep
from blotter.session import ensure_checkpoint_dir, latest_version, model_dir, new_version
from blotter.sources import payloads as PL
from blotter.streaming import batch_analysis as BA
from blotter.streaming.progressive import learned_counts, progressive_quality
from blotter.streaming.runner import run_payload_job, stream_dir
from blotter.sources.tables import distinct_records, read_incident_log

S = T.StringType()
RECORDS = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("position", T.IntegerType())]
                       + [T.StructField(n, S) for n in ["Dates", "Category", "Descript", "DayOfWeek",
                                                         "PdDistrict", "Resolution", "Address"]]
                       + [T.StructField("X", T.DoubleType()), T.StructField("Y", T.DoubleType())])
REJECTS = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("position", T.IntegerType()),
                        T.StructField("reason", S), T.StructField("n_values", T.IntegerType()),
                        T.StructField("payload", S)])


def _schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def _ingest(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    def fn(batch, epoch_id, hold):
        return {"records": PL.ingest_records(batch), "rejects": PL.rejects(batch)}
    return run_payload_job(spark, tables_dir, "ingest", fn, {"records": RECORDS, "rejects": REJECTS})


def payload_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records table: every nine-value record of the stream, keyed by (line_id, position)."""
    return _ingest(spark, tables_dir)["records"]


def payload_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine table: unusable lines and records of the wrong width, with the reason."""
    return _ingest(spark, tables_dir)["rejects"]


def _per_line(spark: SparkSession, tables_dir: str, name: str, ddl: str, compute) -> DataFrame:
    schema = _schema(ddl)

    def fn(batch, epoch_id, hold):
        # Files of much the same size may hold very different amounts of text, so lines are dealt
        # out evenly. They stay with their task from then on, as all results are made by line.
        records = hold(PL.ingest_records(batch.repartition("line_id")))
        # The steps of a job read the records at the same time, which would decode the lines for each.
        records.count()
        return {"result": compute(records, batch, hold)}
    return run_payload_job(spark, tables_dir, name, fn, {"result": schema})["result"]


def stream_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line with records: arrival time, records delivered and records lost to width errors."""
    return _per_line(spark, tables_dir, "batch_counts",
                     "line_id bigint, arrived_at timestamp_ntz, n_records bigint, n_rejected bigint",
                     lambda recs, lines, hold: BA.batch_counts(recs, PL.rejects(lines), lines))


def stream_batch_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per category within each line."""
    return _per_line(spark, tables_dir, "batch_category_counts", "line_id bigint, Category string, n bigint",
                     lambda recs, lines, hold: BA.category_counts(recs))


def stream_batch_top_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's 20 most frequent descriptions."""
    return _per_line(spark, tables_dir, "batch_top_descriptions",
                     "line_id bigint, rank int, Descript string, n bigint",
                     lambda recs, lines, hold: BA.top_descriptions(recs))


def stream_batch_feature_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-squared relevance of X and Y, scaled within each line."""
    return _per_line(spark, tables_dir, "batch_feature_scores", "line_id bigint, feature string, score double",
                     lambda recs, lines, hold: BA.feature_scores(recs))


def stream_batch_categorical_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-squared relevance of per-line weekday, district, resolution and address codes."""
    return _per_line(spark, tables_dir, "batch_categorical_scores", "line_id bigint, feature string, score double",
                     lambda recs, lines, hold: BA.categorical_scores(recs))


def stream_batch_cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-line 39-cluster k-means of the record locations, with cluster sizes."""
    return _per_line(spark, tables_dir, "batch_cluster_sizes", "line_id bigint, cluster int, n bigint",
                     lambda recs, lines, hold: BA.cluster_sizes(recs))


def stream_batch_cluster_sweeps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-line cluster sizes for k 10/20/30, mini-batch sizes 1-5 and seeds 0-4."""
    return _per_line(spark, tables_dir, "batch_cluster_sweeps",
                     "line_id bigint, param string, value int, cluster int, n bigint",
                     lambda recs, lines, hold: BA.cluster_sweeps(recs))


def stream_batch_naive_bayes_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-line naive Bayes retrained on the line's records: exact accuracy and weighted F1."""
    return _per_line(spark, tables_dir, "batch_naive_bayes_metrics",
                     "line_id bigint, batch_size bigint, n_train bigint, n_test bigint, "
                     "accuracy double, weighted_f1 double",
                     lambda recs, lines, hold: BA.naive_bayes_metrics(recs, hold))


def stream_batch_smoothing_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-line naive Bayes quality for smoothing 0 to 4, all lines of a micro-batch in one grouped job."""
    def compute(recs, lines, hold):
        rows = hold(BA.labelled(recs))
        rows = rows.join(BA.eligible_lines(rows).select("line_id"), "line_id", "left_semi")
        return smoothing_sweep(rows, NAIVE_BAYES_SMOOTHING, "key", BA.LINE).withColumnRenamed("value", "smoothing")

    return _per_line(spark, tables_dir, "batch_smoothing_sweep",
                     "line_id bigint, smoothing double, weighted_f1 double, accuracy double, n_flagged bigint", compute)


def combined_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record export and the streamed incidents in one table that holds each incident once."""
    export = distinct_records(read_incident_log(spark, tables_dir))
    return combine_incidents(export, payload_ingest(spark, tables_dir))


def score_payloads_with_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every streamed record with the naive Bayes model saved from the incident table.

    The newest saved model serves. Only where there is none is one fitted on the
    incident table's training records and saved; the stream only applies it.
    """
    saved = model_dir(spark, tables_dir, "naive_bayes")
    path = latest_version(spark, saved, "params")
    if path is None:
        path = new_version(saved)
        fit_naive_bayes(labelled_records(spark, tables_dir)).save(path)
    model = NB.NaiveBayesModel.load(spark, path)

    def compute(recs, lines, hold):
        columns = ["line_id", "position", "Category"]
        docs = recs.select(*columns, BA.description_terms(F.col("Descript")).alias("terms"))
        return NB.predict(model, docs, columns, "terms").select(*columns, "predicted")

    return _per_line(spark, tables_dir, "score_with_saved_model",
                     "line_id bigint, position int, Category string, predicted string", compute)


MODEL_TABLES = {
    "classes": "line_id bigint, label int, Category string, n_c bigint",
    "naive_bayes_weights": "line_id bigint, term string, w array<double>",
    "naive_bayes_summary": "line_id bigint, K int, V bigint, priors array<double>, labels array<string>",
    "logistic_weights": "line_id bigint, term string, w array<double>",
    "logistic_summary": "line_id bigint, K int, V bigint, priors array<double>, labels array<string>",
    "forests": "line_id bigint, tree int, node int, term string, least int, labels array<int>, shares array<double>",
}


def batch_models(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Train three text classifiers on each line's records alone; return their tables and quality.

    The tables of ``MODEL_TABLES`` hold the fitted models by line_id, and
    ``quality`` is the result of :func:`stream_batch_analysis`. Every micro-batch
    trains the models of all its lines in a few grouped jobs; a repeated
    micro-batch replaces its own.
    """
    def fn(batch, epoch_id, hold):
        # Checkpoints keep the plans of the many steps short, and with them the driver's memory.
        ensure_checkpoint_dir(spark)
        rows = BA.labelled(PL.ingest_records(batch)).drop("Descript").checkpoint()
        lines = BA.eligible_lines(rows).where("n_train_classes >= 2").select("line_id", "batch_size").checkpoint()
        rows = rows.join(lines, "line_id", "left_semi")
        train, test = rows.where("is_train"), rows.where("NOT is_train")
        bayes, logistic, forests = fit_naive_bayes(rows, 1.0, BA.LINE), LM.fit_logistic(train), LM.fit_forests(train).checkpoint()
        tables = {"classes": bayes.classes.checkpoint(), "forests": forests}
        for name, model in (("naive_bayes", bayes), ("logistic", logistic)):
            model.weights, model.summary = model.weights.checkpoint(), model.summary.checkpoint()
            tables |= {f"{name}_weights": model.weights, f"{name}_summary": model.summary}
        predicted = [(name, NB.predict(model, test, "key", "terms").select("line_id", "key", "predicted"))
                     for name, model in (("naive_bayes", bayes), ("logistic_regression", logistic))]
        predicted.append(("random_forest", LM.predict_forests(forests, tables["classes"], test, "key")))
        scored = None
        for name, found in predicted:
            found = found.withColumn("model", F.lit(name)).checkpoint()
            scored = found if scored is None else scored.unionByName(found)
        pair = tables["classes"].groupBy("line_id").agg(*(
            F.max(F.when(F.col("label") == label, F.col("Category"))).alias(name)
            for label, name in ((0, "first_class"), (1, "second_class"))))
        scored = scored.join(test.select("line_id", "key", "Category"), ["line_id", "key"]).join(pair, "line_id").checkpoint()
        quality = EV.metric_rows(scored, "first_class", "second_class", ["line_id", "model"])
        return tables | {"quality": quality.join(lines, "line_id").select("line_id", "batch_size", "model", "metric", "value")}

    outputs = MODEL_TABLES | {"quality": "line_id bigint, batch_size bigint, model string, metric string, value double"}
    return run_payload_job(spark, tables_dir, "batch_models", fn, {name: _schema(ddl) for name, ddl in outputs.items()})


def stream_batch_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line, the quality of naive Bayes, logistic regression and a random forest trained on it alone.

    Columns: line_id, batch_size, model, metric and value. Metrics are measured
    on the line's held-out records: weighted_f1, accuracy, and precision, recall
    and f1 of the second most frequent training class against the first. Lines
    without test records or with fewer than two training classes are skipped.
    """
    return batch_models(spark, tables_dir)["quality"]


def stream_progressive_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line, how well a classifier that has learned from all earlier lines predicts its records.

    Columns: line_id, n_seen (records learned from), n_records, accuracy and
    weighted_f1. Lines are taken by line_id, whatever order they arrive in. What
    each line teaches is stored once, across restarts; the results of a run are a
    table of their own with one row for each line.
    """
    def fn(batch, epoch_id, hold):
        return {"learned": learned_counts(BA.labelled(PL.ingest_records(batch)))}

    schema = _schema("line_id bigint, Category string, terms array<string>, n_rows bigint")
    learned = run_payload_job(spark, tables_dir, "progressive_naive_bayes", fn, {"learned": schema})["learned"]
    path = new_version(stream_dir(spark, "progressive_naive_bayes_quality", tables_dir))
    progressive_quality(learned).write.parquet(path)
    return spark.read.parquet(path)


def stream_batch_naive_bayes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line: naive Bayes retrained on the line's records, saved, and judged on those held out.

    Metrics: weighted_f1, accuracy, and precision, recall and f1 of the line's
    second most frequent training class against its first. Lines without test
    records or with fewer than two training classes are skipped. One grouped job
    fits the models of all lines in a micro-batch; their tables hold the line_id.
    """
    def compute(recs, lines, hold):
        rows = hold(BA.labelled(recs))
        lines = hold(BA.eligible_lines(rows).where(F.col("n_train_classes") >= 2).select("line_id", "batch_size"))
        scored, model = BA.naive_bayes_scored(rows.join(lines, "line_id", "left_semi"))
        for table in (model.classes, model.summary, model.weights):
            hold(table)
        model.save(new_version(model_dir(spark, tables_dir, "batch_naive_bayes")))
        pair = model.classes.groupBy("line_id").agg(
            F.max(F.when(F.col("label") == 0, F.col("Category"))).alias("first_class"),
            F.max(F.when(F.col("label") == 1, F.col("Category"))).alias("second_class"))
        metrics = EV.metric_rows(scored.join(pair, "line_id"), "first_class", "second_class", BA.LINE)
        return metrics.join(lines, "line_id").select("line_id", "batch_size", "metric", "value")

    return _per_line(spark, tables_dir, "batch_naive_bayes_report",
                     "line_id bigint, batch_size bigint, metric string, value double", compute)
