"""Feature and text jobs against their SQL statements, plus hand-checked cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from blotter.functions.text import description_terms, tokenize
from blotter.operators import features as FE
from blotter.operators import text_features as TF
from blotter.plans import features as J
from blotter.plans import text as X
from tests.compare import assert_same

CASES = [
    (J, "coordinate_minmax_scale"), (J, "train_test_split"), (J, "category_label_index"),
    (J, "categorical_indexes"), (J, "chi2_location_scores"), (J, "chi2_categorical_scores"),
    (J, "feature_relevance_report"), (J, "select_k_best_features"),
    (X, "tokenize_descriptions"), (X, "remove_stop_words"), (X, "description_vocabulary"),
    (X, "count_vectors"), (X, "count_text_features"),
]


@pytest.mark.parametrize("module,name", CASES)
def test_matches_sql_on_odd_rows(spark, odd, module, name):
    assert_same(getattr(module, name)(spark, odd), getattr(module, name.upper() + "_SQL"), odd)


def test_tokens_and_stop_words(spark):
    # Made-up description with punctuation, an apostrophe and an accented letter.
    df = spark.createDataFrame([("GRAND THEFT, the AUTO_1 can't café",), (None,)], "d string")
    rows = df.select(tokenize(F.col("d")).alias("t"), description_terms(F.col("d")).alias("f")).collect()
    assert rows[0]["t"] == ["grand", "theft", "the", "auto_1", "can", "t", "caf"]
    assert rows[0]["f"] == ["grand", "theft", "auto_1", "can", "caf"]
    assert rows[1]["t"] == [] and rows[1]["f"] == []


def test_hashed_buckets_of_known_terms(spark):
    df = spark.createDataFrame([(1, ["auto", "theft", "grand", "of", "auto"])], "record_id long, terms array<string>")
    row = TF.with_hashed_arrays(df, "terms").first()
    assert dict(zip(row["buckets"], row["counts"])) == {4434: 2.0, 182: 1.0, 3590: 1.0, 4495: 1.0}


def test_idf_of_small_table(spark):
    df = spark.createDataFrame([([1, 2, 3],), ([1, 2],), ([1],)], "buckets array<int>")
    got = {r["bucket"]: (r["doc_freq"], r["idf"]) for r in TF.idf_table(df, min_doc_freq=2).collect()}
    assert got[1] == (3, 0.0) or math.isclose(got[1][1], math.log(4 / 4))
    assert math.isclose(got[2][1], math.log(4 / 3), rel_tol=1e-9)
    assert got[3] == (1, 0.0)


def test_chi2_hand_case(spark):
    df = spark.createDataFrame([(0, 0.0), (0, 0.25), (1, 0.75), (1, 1.0)], "label int, f double")
    assert math.isclose(FE.chi2_scores(df, ["f"], "label").first()["score"], 1.125)


def test_min_max_scale_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    rows = FE.min_max_scale(df, ["a", "b"]).orderBy("a").collect()
    assert [(r["a_scaled"], r["b_scaled"]) for r in rows] == [(0.0, 0.0), (1.0, 0.0)]


def test_frequency_codes_ties_by_text(spark):
    df = spark.createDataFrame([("z",), ("z",), ("b",), ("a",), ("c",)], "v string")
    got = {r["value"]: r["code"] for r in FE.frequency_codes(df, ["v"]).collect()}
    assert got == {"z": 0, "a": 1, "b": 2, "c": 3}


def test_tfidf_matches_counts_times_idf(spark, odd):
    hashed = {r["record_id"]: dict(zip(r["buckets"], r["counts"]))
              for r in X.hashed_term_counts(spark, odd).collect()}
    idf = {r["bucket"]: r["idf"] for r in X.idf_weights(spark, odd).collect()}
    for r in X.tfidf_vectors(spark, odd).collect():
        want = hashed[r["record_id"]]
        assert list(want) == list(r["buckets"])
        for b, w in zip(r["buckets"], r["weights"]):
            assert math.isclose(w, want[b] * idf[b], rel_tol=1e-9, abs_tol=1e-12)
