"""Texts and descriptions that many records share are worked on once."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import functions as F

from blotter.operators import classify as CL
from blotter.operators import text_features as TF
from blotter.operators import text_prep as TP


def test_texts_are_spread_over_the_cores_only(spark):
    rows = spark.range(3000).select(
        F.col("id").alias("record_id"), F.lit("THEFT").alias("Category"), F.lit(True).alias("is_train"),
        F.concat(F.lit("Petty theft "), F.col("id") % 300).alias("Descript"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        texts = TP.distinct_texts(rows, ["is_train"], parts=1)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert texts.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert sorted(texts.select(F.size("terms"), "n_rows").distinct().collect()) == [(3, 10)]
    assert texts.count() == 300


def test_each_description_is_scored_once(spark):
    """A stage that counts its input rows shows how many rows the pipeline was given."""
    stage = SQLTransformer(statement="SELECT *, CAST(count(*) OVER () AS string) AS predicted, "
                                     "CAST(0 AS double) AS prediction FROM __THIS__")
    rows = spark.createDataFrame([(i, "THEFT", [None, "a", "b"][i % 3]) for i in range(30)],
                                 "record_id long, Category string, Descript string")
    pipeline = PipelineModel(stages=[stage, VectorAssembler(inputCols=["prediction"], outputCol="probability")])
    got = CL.score(pipeline, rows).select("record_id", "Descript", "predicted").collect()
    assert sorted(r.record_id for r in got) == list(range(30))
    assert {r.predicted for r in got} == {"3"}


def test_terms_are_counted_in_one_pass(spark):
    """The text is not searched again for each of its terms."""
    docs = spark.createDataFrame([(["auto", "theft", "auto"], 2), (["theft"], 3), ([], 1), (None, 1)], "terms array<string>, n_rows long")
    stats = TF.term_stats(docs, "terms", weight="n_rows")
    assert {tuple(r) for r in stats.collect()} == {("auto", 2, 4), ("theft", 5, 5)}
    assert "filter(" not in stats._jdf.queryExecution().optimizedPlan().toString()
