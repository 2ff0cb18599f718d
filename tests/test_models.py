"""Classifier jobs: exact naive Bayes and its evaluation against SQL, laws for the rest."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blotter.operators import evaluate as EV


@pytest.fixture(scope="module")
def pairs(spark):
    rows = [("0", "0")] * 3 + [("0", "1"), ("1", "1"), ("1", "1"), ("1", "0"), ("1", "0"), ("1", "2"), ("2", "1")]
    return spark.createDataFrame(rows, "Category string, predicted string")


def test_weighted_f1_hand_case(spark, pairs):
    row = EV.weighted_f1_accuracy(pairs).first()
    assert row["n"] == 10 and round(row["accuracy"], 6) == 0.5 and round(row["weighted_f1"], 6) == 0.488889


def test_pair_and_class_scores_hand_case(spark, pairs):
    counts = EV.pair_confusion(pairs, "0", "1").first()
    assert (counts["tp"], counts["tn"], counts["fp"], counts["fn"]) == (2, 3, 1, 2)
    s = EV.pair_scores(EV.pair_confusion(pairs, "0", "1")).first()
    assert (round(s["precision"], 6), s["recall"], round(s["f1"], 6)) == (0.666667, 0.5, 0.571429)
    c1 = EV.class_scores(pairs).where(F.col("class") == "1").first()
    assert (c1["precision"], c1["recall"], round(c1["f1"], 6)) == (0.5, 0.4, 0.444444)


def test_empty_scores_are_null(spark):
    empty = spark.createDataFrame([], "Category string, predicted string")
    row = EV.weighted_f1_accuracy(empty).first()
    assert row["n"] == 0 and row["accuracy"] is None and row["weighted_f1"] is None
