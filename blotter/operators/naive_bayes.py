"""Multinomial naive Bayes as grouped DataFrame aggregations.

The model is fitted and applied with joins and aggregations keyed by an
optional group (for example one stream batch per ``line_id``), so thousands
of independent per-batch models train in one distributed job, and the
whole-table model is the same code with no group. A fitted model is three
small tables (classes, per-term weight vectors, per-group summary) that are
saved as parquet together with the vocabulary and class texts.

With smoothing s, K classes, V vocabulary terms, n_c training rows of class c
among N and n_ct the count of term t in class c:
prior_c = ln((n_c + s) / (N + K s)), weight_ct = ln((n_ct + s) / (sum_t n_ct + V s)),
and minus infinity when n_ct + s = 0. A row scores prior_c plus the sum of
count_t * weight_ct over its terms; the prediction is the highest score,
ties to the lower label (the more frequent class, then the text order).
"""

from __future__ import annotations

import posixpath
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators import text_features as TF
from blotter.session import ensure_checkpoint_dir

NEG_INF = float("-inf")


@dataclass
class NaiveBayesModel:
    """Fitted model tables.

    ``classes``: (group..., label, Category, n_c); ``weights``: (group...,
    term, w) with ``w[c]`` the weight of the term for label c; ``summary``:
    (group..., K, V, priors, labels).
    """

    group_cols: list[str]
    smoothing: float
    classes: DataFrame
    weights: DataFrame
    summary: DataFrame

    def persist(self) -> "NaiveBayesModel":
        """Keep the model tables in memory for repeated prediction."""
        self.classes = self.classes.persist()
        self.summary = self.summary.persist()
        self.weights = self.weights.persist()
        return self

    def unpersist(self) -> None:
        for df in (self.classes, self.summary, self.weights):
            df.unpersist()

    def save(self, path: str) -> None:
        for name in ("classes", "weights", "summary"):
            getattr(self, name).write.mode("overwrite").parquet(posixpath.join(path, name))
        spark = self.classes.sparkSession
        spark.createDataFrame([(",".join(self.group_cols), float(self.smoothing))],
                              "group_cols string, smoothing double").write.mode("overwrite").parquet(
            posixpath.join(path, "params"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "NaiveBayesModel":
        params = spark.read.parquet(posixpath.join(path, "params")).first()
        group_cols = [c for c in params["group_cols"].split(",") if c]
        read = lambda name: spark.read.parquet(posixpath.join(path, name))
        return NaiveBayesModel(group_cols, params["smoothing"], read("classes"), read("weights"), read("summary"))


def class_labels(train: DataFrame, group_cols: list[str], class_col: str = "Category",
                 weight: str | None = None) -> DataFrame:
    """(group..., Category, label, n_c): labels 0.. by training count descending, then text."""
    counts = train.groupBy(*group_cols, class_col).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("n_c"))
    w = Window.partitionBy(*group_cols).orderBy(F.col("n_c").desc(), F.col(class_col))
    return counts.withColumn("label", (F.row_number().over(w) - 1).cast("int"))


def term_counts(train: DataFrame, terms: str, vocab: DataFrame, classes: DataFrame,
                group_cols: list[str] | None = None, weight: str | None = None) -> DataFrame:
    """(group..., term, label, n_ct): how often each class has each term of ``vocab``; computed and stored.

    Rows with the same class and terms are counted first, so a description
    that many records share is split into its terms once. A row counts as
    ``weight`` rows if given.
    """
    group_cols = group_cols or []
    ensure_checkpoint_dir(train.sparkSession)
    texts = train.groupBy(*group_cols, "Category", terms).agg(
        (F.sum(weight) if weight else F.count(F.lit(1))).alias("n_rows"))
    counts = (texts.select(*group_cols, "Category", "n_rows", F.explode(terms).alias("term"))
              .groupBy(*group_cols, "Category", "term").agg(F.sum("n_rows").cast("double").alias("n_ct")))
    return (counts.join(vocab.select(*group_cols, "term"), [*group_cols, "term"], "left_semi")
            .join(classes.select(*group_cols, "Category", "label"), [*group_cols, "Category"])
            .select(*group_cols, "term", "label", "n_ct")).checkpoint()


def fit(train: DataFrame, terms: str, vocab: DataFrame, group_cols: list[str] | None = None,
        smoothing: float = 1.0, classes: DataFrame | None = None, weight: str | None = None,
        counts: DataFrame | None = None) -> NaiveBayesModel:
    """Fit on ``train`` rows (group..., Category, terms) over ``vocab`` (group..., term).

    A row counts as ``weight`` rows if given. ``counts`` may give the result of
    :func:`term_counts`, which fits with other smoothing share.
    """
    group_cols = group_cols or []
    s = float(smoothing)
    if classes is None:
        ensure_checkpoint_dir(train.sparkSession)
        classes = class_labels(train, group_cols, weight=weight).checkpoint()
    n_ct = counts if counts is not None else term_counts(train, terms, vocab, classes, group_cols, weight)
    totals = n_ct.groupBy(*group_cols, "label").agg(F.sum("n_ct").alias("t_c"))
    v = vocab.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("V"))
    per_class = (classes.join(totals, [*group_cols, "label"], "left")
                 .select(*group_cols, "label", "Category", "n_c", F.coalesce("t_c", F.lit(0.0)).alias("t_c")))
    summary = (per_class.groupBy(*group_cols)
               .agg(F.sort_array(F.collect_list(F.struct("label", "Category", "n_c", "t_c"))).alias("_c"))
               .join(v, group_cols, "left") if group_cols else
               per_class.agg(F.sort_array(F.collect_list(F.struct("label", "Category", "n_c", "t_c"))).alias("_c"))
               .select("_c", F.lit(v.select(F.coalesce(F.first("V"), F.lit(0))).scalar()).alias("V")))
    summary = summary.withColumn("V", F.coalesce("V", F.lit(0)).cast("long"))
    n_total = F.aggregate(F.col("_c"), F.lit(0).cast("long"), lambda acc, c: acc + c["n_c"])
    k = F.size("_c")
    summary = summary.select(
        *group_cols, k.alias("K"), "V",
        F.transform("_c", lambda c: _log_ratio(c["n_c"] + s, n_total + k * s)).alias("priors"),
        F.transform("_c", lambda c: c["Category"]).alias("labels"),
        F.transform("_c", lambda c: c["t_c"]).alias("t_c"))
    sparse = n_ct.groupBy(*group_cols, "term").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "n_ct"))).alias("_m"))
    vocab_terms = vocab.select(*group_cols, "term").join(sparse, [*group_cols, "term"], "left")
    if group_cols:
        joined = vocab_terms.join(summary.select(*group_cols, "V", "t_c"), group_cols)
        v_col, t_col = F.col("V"), F.col("t_c")
    else:
        # One model: its per-class totals (K numbers) become literals.
        first = summary.select("V", "t_c").first()
        joined = vocab_terms
        v_col = F.lit(first["V"])
        t_col = F.array(*[F.lit(float(t)) for t in first["t_c"]]) if first["t_c"] else F.array().cast("array<double>")
    weights = joined.select(*group_cols, "term", F.transform(
        t_col, lambda t, c: _log_ratio(F.coalesce(F.element_at("_m", c.cast("int")), F.lit(0.0)) + s,
                                       t + v_col * s)).alias("w"))
    return NaiveBayesModel(group_cols, s, classes.select(*group_cols, "label", "Category", "n_c"),
                           weights, summary.drop("t_c"))


def _log_ratio(num: Column, den: Column) -> Column:
    """ln(num / den), minus infinity when num is 0."""
    return F.when(num == 0, F.lit(NEG_INF)).otherwise(F.ln(F.try_divide(num, den)))


# Up to so many distinct texts are sent to every task with their predictions.
FEW_TEXTS = 50_000


def predict(model: NaiveBayesModel, docs: DataFrame, key: str | list[str], terms: str,
            texts: DataFrame | None = None) -> DataFrame:
    """(group..., key, label, predicted, all_neg_inf) for rows (group..., key, terms).

    ``key`` names the columns to keep. ``texts`` may give rows that hold all
    lists of terms in ``docs``, where these are known already.

    Each distinct list of terms is scored once, and the rows take the
    prediction of theirs. The weights of one model, at most a vector for each
    vocabulary term, are sent to every task. With groups,
    :func:`_predict_groups` scores the texts of one group at a time.
    """
    g = model.group_cols
    text = F.coalesce(terms, F.array().cast("array<string>")).alias("_text")
    docs = docs.select(*g, *([key] if isinstance(key, str) else key), text)
    texts = (docs.select(*g, "_text") if texts is None else texts.select(*g, text)).distinct()
    if g:
        return docs.join(_predict_groups(model, texts), [*g, "_text"]).drop("_text")
    first = model.summary.select("priors", "labels").first()
    priors, labels = np.array(first["priors"], dtype=float), np.array(first["labels"], dtype=object)
    weights = {term: np.array(w, dtype=float) for term, w in model.weights.select("term", "w").collect()}

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            if not len(labels):
                yield texts.assign(label=None, predicted=None, all_neg_inf=None)
                continue
            scores = _scores(texts["_text"], priors, weights)
            label = scores.argmax(axis=1)
            yield texts.assign(label=label, predicted=labels[label], all_neg_inf=np.isneginf(scores.max(axis=1)))

    predicted = texts.mapInPandas(score, "_text array<string>, label int, predicted string, all_neg_inf boolean")
    ensure_checkpoint_dir(docs.sparkSession)
    predicted = predicted.checkpoint()
    if predicted.count() <= FEW_TEXTS:
        predicted = F.broadcast(predicted)
    return docs.join(predicted, "_text").drop("_text")


def _scores(texts: pd.Series, priors: np.ndarray, weights: dict[str, np.ndarray]) -> np.ndarray:
    """The score of each text for each class; terms are added in order, so equal texts score the same."""
    scores = np.tile(priors, (len(texts), 1))
    for row, terms in zip(scores, texts):
        for term, count in sorted(Counter(terms).items()):
            if term in weights:
                row += count * weights[term]
    return scores


def _predict_groups(model: NaiveBayesModel, texts: DataFrame) -> DataFrame:
    """(group..., _text, label, predicted, all_neg_inf) of the distinct ``texts``, each by the model of its group.

    A group's weights reach its task once, and not once for every text that
    holds the term, so a group's model and texts must fit one task together.
    """
    g = model.group_cols
    # The priors come first, as the weights of no term.
    tables = (model.summary.select(*g, F.lit(None).cast("string").alias("term"), F.col("priors").alias("w"), "labels")
              .unionByName(model.weights.select(*g, "term", "w"), allowMissingColumns=True))
    # Columns of their own for the groups let Spark tell the two sides of a cogroup apart.
    texts = texts.select(*(F.col(c).alias(c) for c in g), "_text")

    def score(texts: pd.DataFrame, tables: pd.DataFrame) -> pd.DataFrame:
        prior = tables[tables["term"].isna()]
        if not len(texts) or not len(prior):
            return pd.DataFrame(columns=[*g, "_text", "label", "predicted", "all_neg_inf"], dtype=object)
        weights = dict(zip(tables["term"], tables["w"]))
        scores = _scores(texts["_text"], prior["w"].iloc[0], weights)
        label = scores.argmax(axis=1)
        return texts.assign(label=label, predicted=prior["labels"].iloc[0][label], all_neg_inf=np.isneginf(scores.max(axis=1)))

    keys = "".join(f"`{c}` {texts.schema[c].dataType.simpleString()}, " for c in g)
    return texts.groupBy(*g).cogroup(tables.groupBy(*g)).applyInPandas(
        score, f"{keys}_text array<string>, label int, predicted string, all_neg_inf boolean")


def grouped_vocabulary(train: DataFrame, terms: str, group_cols: list[str],
                       weight: str | None = None) -> DataFrame:
    """Training vocabulary per group: (group..., term, term_index)."""
    return TF.vocabulary(train, terms, group_cols=group_cols, weight=weight).select(*group_cols, "term", "term_index")
