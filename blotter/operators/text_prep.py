"""Classifier inputs: split, class labels and description vectors.

Vocabulary, IDF weights and class labels are fitted on the training part
only; the vocabulary (at most 10,000 terms) and the class list are the only
things brought to the driver, to build the JVM transformers that are shipped
to every task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.split import is_train as split_is_train
from blotter.functions.text import description_terms
from blotter.operators import text_features as TF
from blotter.functions.vectors import sparse_parts
from blotter.session import ensure_checkpoint_dir


@dataclass
class TextFeatures:
    """Prepared rows plus the fitted vocabulary and class labels.

    ``texts`` are the distinct texts of the rows (:func:`distinct_texts`) with
    ``label`` and ``features``; classifiers are fitted and measured on them.
    ``data`` has the key, ``is_train``, ``Category``, ``label`` (null for a
    test class never seen in training), ``terms`` and ``features`` (a vector).
    ``labels[i]`` is the class text of label i.
    """

    data: DataFrame
    texts: DataFrame
    vocab: list[str]
    labels: list[str]
    kind: str
    idf_model: object = None


# A text that many rows share is kept in up to so many parts, each with its number
# of rows, so that the trees of a forest still draw different shares of it.
TEXT_PARTS = 16

# About so many texts are worked on by one task where there are more than the cores share.
TASK_TEXTS = 50_000


def distinct_texts(rows: DataFrame, by: list[str], key: str = "record_id", parts: int = TEXT_PARTS,
                   spread: bool = True) -> DataFrame:
    """(by..., Category, terms, n_rows): the texts of the rows, whose lineage is cut.

    Each text is in up to ``parts`` rows; classifiers that only add up counts need one.
    Rows with a ``Descript`` are grouped by it first, so that terms are made of each once.
    Without ``spread``, texts stay in the partitions of their rows.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    part = F.pmod(F.xxhash64(key), F.lit(parts)).alias("part")
    if "Descript" in rows.columns:
        counts = rows.groupBy(*by, "Category", "Descript", part).agg(F.count(F.lit(1)).alias("n"))
        counts = counts.withColumn("terms", description_terms(F.col("Descript")))
    else:
        counts = rows.select(*by, "Category", "terms", part, F.lit(1).alias("n"))
    texts = counts.groupBy(*by, "Category", "terms", "part").agg(F.sum("n").alias("n_rows"))
    # A fit works on all texts many times, so they are spread over the cores; with more
    # partitions, a forest would only add up more copies of its statistics.
    stored = texts.drop("part").checkpoint()
    if not spread:
        return stored
    return stored.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, stored.count() // TASK_TEXTS)).checkpoint()


def training_classes(train: DataFrame, class_col: str = "Category", weight: str | None = None) -> list[str]:
    """Class texts ordered by training-row count descending, then text."""
    rows = (train.groupBy(class_col).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("n"))
            .orderBy(F.col("n").desc(), F.col(class_col)).collect())
    return [r[0] for r in rows]


def label_of(category: Column, labels: list[str]) -> Column:
    """0-based position of ``category`` in ``labels`` as a double; null when absent."""
    if not labels:
        return F.lit(None).cast("double")
    pos = F.array_position(F.array(*[F.lit(x) for x in labels]), category)
    return F.when(pos > 0, (pos - 1).cast("double"))


def prepare(records: DataFrame, key: str = "record_id", kind: str = "counts",
            split: Column | None = None) -> TextFeatures:
    """Prepare labelled records (non-null ``Category``) for the classifiers.

    ``split`` is a boolean column marking training rows; by default the
    70/30 md5 split of ``key``. ``kind`` is ``"counts"`` (vocabulary term
    counts) or ``"tfidf"`` (hashed term counts weighted by training IDF).
    """
    split = split if split is not None else split_is_train(F.col(key))
    rows = (records.where(F.col("Category").isNotNull())
            .select(key, "Category", "Descript", split.alias("is_train"),
                    description_terms(F.col("Descript")).alias("terms")))
    texts = distinct_texts(rows, ["is_train"], key)
    train = texts.where("is_train")
    labels = training_classes(train, weight="n_rows")
    vocab, idf_model = [], None
    if kind == "counts":
        vocab = TF.collect_vocabulary(TF.vocabulary(train, "terms", weight="n_rows"))
    elif kind == "tfidf":
        copies = train.select("terms", F.explode(F.sequence(F.lit(1).cast("long"), "n_rows")))
        idf_model = TF.fit_idf(TF.hashing_tf("terms", "tf").transform(copies), "tf", "features")
    else:
        raise ValueError(f"unknown feature kind {kind!r}")
    prep = TextFeatures(rows, texts, vocab, labels, kind, idf_model)
    prep.data, prep.texts = with_features(prep, rows), with_features(prep, texts)
    return prep


def with_features(prep: TextFeatures, rows: DataFrame) -> DataFrame:
    """Add ``label`` and ``features`` to rows with ``Category`` and ``terms``."""
    rows = rows.withColumn("label", label_of(F.col("Category"), prep.labels))
    if prep.kind == "counts":
        return TF.count_vectorizer(prep.vocab, "terms", "features").transform(rows)
    return prep.idf_model.transform(TF.hashing_tf("terms", "tf").transform(rows)).drop("tf")


def test_texts(prep: TextFeatures) -> DataFrame:
    """The distinct texts of the test rows, each in one row, to measure classifiers on."""
    texts = prep.texts.where(~F.col("is_train")).groupBy("Category", "terms").agg(F.sum("n_rows").alias("n_rows"))
    return with_features(prep, texts)


def with_vector_arrays(df: DataFrame, vector: str, index_name: str, value_name: str) -> DataFrame:
    """Add a vector's ascending indices and their values as arrays."""
    parts = sparse_parts(F.col(vector))
    return df.withColumn(index_name, parts["indices"]).withColumn(value_name, parts["values"])
