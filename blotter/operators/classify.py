"""Text classifiers as MLlib pipelines that carry their vocabulary and labels.

A saved pipeline turns raw ``Descript`` text into a predicted class text:
a SQL stage makes the description terms, a count vectorizer (or hashing and
IDF) makes the vector, the fitted classifier predicts a label index and an
index-to-string stage names the class.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes, RandomForestClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import STOP_WORDS, TOKEN_PATTERN
from blotter.operators import text_features as TF
from blotter.operators.text_prep import TextFeatures
from blotter.session import ensure_checkpoint_dir

FOREST_SEED = 42
FOREST_NODE_MEMORY_MB = 1024

_STOP = ", ".join(f"'{w}'" for w in STOP_WORDS)
TERMS_STATEMENT = (
    "SELECT *, filter(regexp_extract_all(lower(coalesce(Descript, '')), '" + TOKEN_PATTERN + "', 0), "
    "t -> NOT t IN (" + _STOP + ")) AS description_terms FROM __THIS__")

DEFAULTS = {
    "logistic": {"maxIter": 20, "regParam": 0.3, "elasticNetParam": 0.0},
    "naive_bayes": {"smoothing": 1.0},
    "random_forest": {"numTrees": 100, "maxDepth": 4, "maxBins": 32},
}


def estimator(kind: str, **params):
    """An unfitted MLlib classifier reading ``features`` and ``label``."""
    merged = {**DEFAULTS[kind], **params}
    if kind == "logistic":
        return LogisticRegression(featuresCol="features", labelCol="label", family="auto",
                                  standardization=True, fitIntercept=True, **merged)
    if kind == "naive_bayes":
        return NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", **merged)
    if kind == "random_forest":
        # A larger per-pass node budget and cached node ids cut the number of
        # passes over the data for deep, many-tree forests; they do not change
        # what is fitted.
        return RandomForestClassifier(featuresCol="features", labelCol="label", impurity="gini",
                                      seed=FOREST_SEED, maxMemoryInMB=FOREST_NODE_MEMORY_MB,
                                      cacheNodeIds=True, **merged)
    raise ValueError(f"unknown classifier {kind!r}")


def text_pipeline(prep: TextFeatures, fitted) -> PipelineModel:
    """Wrap a fitted classifier with the stages that make its input from ``Descript``."""
    terms = SQLTransformer(statement=TERMS_STATEMENT)
    if prep.kind == "counts":
        vector_stages = [TF.count_vectorizer(prep.vocab, "description_terms", "features")]
    else:
        vector_stages = [TF.hashing_tf("description_terms", "tf"), prep.idf_model]
    name = IndexToString(inputCol="prediction", outputCol="predicted", labels=prep.labels)
    return PipelineModel(stages=[terms, *vector_stages, fitted, name])


def fit(prep: TextFeatures, kind: str, train: DataFrame | None = None, **params):
    """Fit ``kind`` on the prepared training texts, each weighted by its rows; returns the bare MLlib model."""
    rows = train if train is not None else prep.texts.where("is_train")
    return estimator(kind, weightCol="n_rows", **params).fit(rows)


# Up to so many distinct descriptions are sent to every task with their predictions.
FEW_DESCRIPTIONS = 50_000


def join_by_description(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Rows with the columns that ``found`` has for their ``Descript``, null being a value like others."""
    ensure_checkpoint_dir(rows.sparkSession)
    found = found.withColumnRenamed("Descript", "_text").checkpoint()
    if found.count() <= FEW_DESCRIPTIONS:
        found = F.broadcast(found)
    return rows.join(found, F.col("Descript").eqNullSafe(F.col("_text"))).drop("_text")


def score(pipeline: PipelineModel, rows: DataFrame, key: str = "record_id", keep: tuple[str, ...] = (),
          descriptions: DataFrame | None = None) -> DataFrame:
    """(key, Category, Descript, keep..., predicted, probability, label_index, probabilities) of raw rows.

    Each distinct ``Descript`` is scored once, and the rows take the result of
    theirs. ``descriptions`` may give rows that hold all of them and are cheaper to read.
    """
    texts = (rows if descriptions is None else descriptions).select("Descript").distinct()
    probs = vector_to_array(F.col("probability"))
    scored = pipeline.transform(texts).select(
        "Descript", "predicted",
        F.element_at(probs, F.col("prediction").cast("int") + 1).alias("probability"),
        F.col("prediction").cast("int").alias("label_index"),
        probs.alias("probabilities"))
    return join_by_description(rows.select(key, "Category", "Descript", *keep), scored)


def scored_by_model(fitted, data: DataFrame, labels: list[str]) -> DataFrame:
    """Apply a bare fitted classifier to prepared rows and name its predictions."""
    out = fitted.transform(data)
    return IndexToString(inputCol="prediction", outputCol="predicted", labels=labels).transform(out)


def confusion_counts(fitted, texts: DataFrame, labels: list[str]) -> DataFrame:
    """(Category, predicted, n_rows) of a bare fitted classifier on prepared texts, computed and stored."""
    ensure_checkpoint_dir(texts.sparkSession)
    return (scored_by_model(fitted, texts, labels).groupBy("Category", "predicted")
            .agg(F.sum("n_rows").alias("n_rows")).checkpoint())
