"""Description text to term vectors: vocabulary, counts, hashed counts, IDF.

Vectors are built by MLlib transformers, which work row by row in the JVM
with the (bounded) vocabulary or IDF vector shipped to every task; plain
``indices``/``counts`` arrays are read out of the vectors without Python.
"""

from __future__ import annotations

from pyspark.ml.feature import IDF, CountVectorizerModel, HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.vectors import sparse_parts

VOCAB_SIZE = 10_000
MIN_DOC_FREQ = 5
NUM_BUCKETS = 10_000


def term_stats(docs: DataFrame, terms: str, group_cols: list[str] | None = None,
               weight: str | None = None) -> DataFrame:
    """``(group..., term, doc_freq, total)`` over the rows of ``docs``.

    A row's terms are listed once as found and once without repeats, and summed
    up in one aggregation, so the work grows with the length of the text and not
    with its square. A row counts as ``weight`` rows if given.
    """
    group_cols = group_cols or []

    def listed(found: Column, in_docs: int, in_total: int) -> Column:
        return F.transform(found, lambda t: F.struct(t.alias("term"), F.lit(in_docs).alias("_d"), F.lit(in_total).alias("_c")))

    per_doc = docs.select(*group_cols, (F.col(weight) if weight else F.lit(1)).alias("_n"),
                          F.inline(F.concat(listed(F.array_distinct(terms), 1, 0), listed(F.col(terms), 0, 1))))
    return per_doc.groupBy(*group_cols, "term").agg(
        F.sum(F.col("_n") * F.col("_d")).alias("doc_freq"), F.sum(F.col("_n") * F.col("_c")).alias("total"))


def vocabulary(docs: DataFrame, terms: str, min_df: int = MIN_DOC_FREQ,
               vocab_size: int = VOCAB_SIZE, group_cols: list[str] | None = None,
               weight: str | None = None) -> DataFrame:
    """``(group..., term, term_index, doc_freq, total)``: the kept terms.

    Terms in at least ``min_df`` rows, ordered by total count descending then
    term, the first ``vocab_size`` kept. Without groups the cut is a top-k
    (each task keeps at most ``vocab_size`` candidates); with groups it is a
    per-group window over the group's candidate terms.
    """
    group_cols = group_cols or []
    stats = term_stats(docs, terms, group_cols, weight).where(F.col("doc_freq") >= min_df)
    order = [F.col("total").desc(), F.col("term")]
    if not group_cols:
        top = stats.orderBy(*order).limit(vocab_size)
        idx = F.row_number().over(Window.orderBy(*order)) - 1
        return top.select("term", idx.cast("int").alias("term_index"), "doc_freq", "total")
    idx = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)) - 1
    return (stats.select(*group_cols, "term", idx.cast("int").alias("term_index"), "doc_freq", "total")
            .where(F.col("term_index") < vocab_size))


def collect_vocabulary(vocab: DataFrame) -> list[str]:
    """The vocabulary's terms in index order; at most ``VOCAB_SIZE`` strings."""
    return [r[0] for r in vocab.orderBy("term_index").select("term").collect()]


def count_vectorizer(terms: list[str], input_col: str, output_col: str = "features") -> CountVectorizerModel:
    """A fitted count vectorizer over the given vocabulary (order = index).

    An empty vocabulary is replaced by the single term "", which no token
    equals, so every row gets an empty vector.
    """
    return CountVectorizerModel.from_vocabulary(terms or [""], inputCol=input_col, outputCol=output_col)


def with_count_arrays(df: DataFrame, terms_col: str, vocab_terms: list[str],
                      indices: str = "indices", counts: str = "counts") -> DataFrame:
    """Add ascending vocabulary ``indices`` and their ``counts`` for each row."""
    if not vocab_terms:
        return df.withColumn(indices, F.array().cast("array<int>")).withColumn(
            counts, F.array().cast("array<double>"))
    parts = sparse_parts(F.col("_vec"))
    return (count_vectorizer(vocab_terms, terms_col, "_vec").transform(df)
            .withColumn(indices, parts["indices"]).withColumn(counts, parts["values"]).drop("_vec"))


def hashing_tf(terms_col: str, output_col: str = "tf", num_features: int = NUM_BUCKETS) -> HashingTF:
    """Term counts in hashed buckets (32-bit MurmurHash3, seed 42, of the UTF-8 bytes)."""
    return HashingTF(inputCol=terms_col, outputCol=output_col, numFeatures=num_features)


def with_hashed_arrays(df: DataFrame, terms_col: str, buckets: str = "buckets",
                       counts: str = "counts", num_features: int = NUM_BUCKETS) -> DataFrame:
    """Add ascending hashed ``buckets`` and the number of tokens in each."""
    parts = sparse_parts(F.col("_tf"))
    return (hashing_tf(terms_col, "_tf", num_features).transform(df)
            .withColumn(buckets, parts["indices"]).withColumn(counts, parts["values"]).drop("_tf"))


def idf_table(hashed: DataFrame, buckets: str = "buckets", min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """``(bucket, doc_freq, idf)`` for every bucket hit by at least one row.

    idf = ln((N + 1) / (doc_freq + 1)) when doc_freq >= ``min_doc_freq``, else 0,
    with N the number of rows (a scalar subquery).
    """
    n = hashed.select(F.count(F.lit(1))).scalar()
    df_counts = hashed.select(F.explode(buckets).alias("bucket")).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("doc_freq"))
    idf = F.when(F.col("doc_freq") >= min_doc_freq,
                 F.ln((n + 1) / (F.col("doc_freq") + 1))).otherwise(F.lit(0.0))
    return df_counts.select("bucket", "doc_freq", idf.alias("idf"))


def fit_idf(hashed_vectors: DataFrame, input_col: str = "tf", output_col: str = "tfidf",
            min_doc_freq: int = MIN_DOC_FREQ):
    """MLlib IDF fitted on the given rows; document frequencies are one tree-aggregated vector."""
    return IDF(inputCol=input_col, outputCol=output_col, minDocFreq=min_doc_freq).fit(hashed_vectors)
