"""Sweeps and cross-validation: the exact naive Bayes curve against SQL, laws for the rest."""

from __future__ import annotations

import threading

import pytest
from pyspark.sql import functions as F

from blotter.operators import text_prep as TP


def _majority_f1(prep):
    test = prep.data.where(~F.col("is_train"))
    from blotter.operators import evaluate as EV
    return EV.weighted_f1_accuracy(test.withColumn("predicted", F.lit(prep.labels[0]))).first()


def test_sweeps_share_texts_that_count_every_record(spark):
    rows = spark.range(2000).select(
        F.col("id").alias("record_id"), (F.col("id") % 10 < 7).alias("is_train"), F.lit("THEFT").alias("Category"),
        F.array(F.lit("petty"), F.lit("theft")).alias("terms"))
    texts = TP.distinct_texts(rows, ["is_train"])
    assert texts.count() <= 2 * TP.TEXT_PARTS
    assert dict(texts.groupBy("is_train").agg(F.sum("n_rows")).collect()) == {True: 1400, False: 600}
