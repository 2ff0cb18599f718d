"""Text jobs: tokens, vocabulary, count and hashed vectors, IDF, classifier inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import STOP_WORDS, description_terms, tokenize
from blotter.operators import text_features as TF
from blotter.operators import text_prep as TP
from blotter.sources.tables import distinct_records, read_incident_log


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_records(read_incident_log(spark, tables_dir))


def _terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _records(spark, tables_dir).select("record_id", description_terms(F.col("Descript")).alias("terms"))


def tokenize_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case word tokens of each record's description."""
    return _records(spark, tables_dir).select("record_id", tokenize(F.col("Descript")).alias("tokens"))


_STOP_LIST = ", ".join(f"'{w}'" for w in STOP_WORDS)
_TOKENS_SQL = "regexp_extract_all(lower(coalesce(Descript, '')), '[a-z0-9_]+')"
_TERMS_SQL = f"list_filter({_TOKENS_SQL}, lambda x: x NOT IN ({_STOP_LIST}))"
_BUCKET_SQL = "mod(CAST('0x' || substr(md5('100:' || CAST(record_id AS VARCHAR)), 1, 8) AS BIGINT), 100)"

TOKENIZE_DESCRIPTIONS_SQL = f"""
SELECT record_id, {_TOKENS_SQL} AS tokens FROM (SELECT DISTINCT record_id, Descript FROM incident_log)
"""


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's tokens without the job's seven stop words."""
    return _terms(spark, tables_dir).withColumnRenamed("terms", "filtered")


REMOVE_STOP_WORDS_SQL = f"""
SELECT record_id, {_TERMS_SQL} AS filtered FROM (SELECT DISTINCT record_id, Descript FROM incident_log)
"""


def description_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms in at least five records, by total count then term, at most 10,000."""
    return TF.vocabulary(_terms(spark, tables_dir), "terms")


def _vocab_sql(terms_rows: str) -> str:
    """Vocabulary of rows (record_id, terms)."""
    return f"""
SELECT term, CAST(row_number() OVER (ORDER BY total DESC, term) - 1 AS INTEGER) AS term_index, doc_freq, total
FROM (SELECT term, count(DISTINCT record_id) AS doc_freq, count(*) AS total
      FROM (SELECT record_id, unnest(terms) AS term FROM ({terms_rows})) GROUP BY term)
WHERE doc_freq >= 5
QUALIFY term_index < 10000
"""


_ALL_TERMS_SQL = f"SELECT record_id, {_TERMS_SQL} AS terms FROM (SELECT DISTINCT record_id, Descript FROM incident_log)"
DESCRIPTION_VOCABULARY_SQL = _vocab_sql(_ALL_TERMS_SQL)


def count_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's vocabulary term indices (ascending) and counts."""
    terms = _terms(spark, tables_dir)
    vocab = TF.collect_vocabulary(TF.vocabulary(terms, "terms"))
    return TF.with_count_arrays(terms, "terms", vocab).select("record_id", "indices", "counts")


def _count_arrays_sql(rows: str, vocab: str, extra: str = "") -> str:
    """Per row of ``rows`` (record_id, terms{extra}): vocabulary indices and counts."""
    return f"""
WITH r AS ({rows}), v AS ({vocab}),
c AS (SELECT e.record_id, v.term_index, count(*) AS cnt
      FROM (SELECT record_id, unnest(terms) AS term FROM r) e JOIN v USING (term) GROUP BY ALL)
SELECT r.record_id{extra},
       coalesce(list(CAST(c.term_index AS INTEGER) ORDER BY c.term_index) FILTER (WHERE c.term_index IS NOT NULL), []) AS indices,
       coalesce(list(CAST(c.cnt AS DOUBLE) ORDER BY c.term_index) FILTER (WHERE c.term_index IS NOT NULL), []) AS counts
FROM r LEFT JOIN c USING (record_id)
GROUP BY ALL
"""


COUNT_VECTORS_SQL = _count_arrays_sql(_ALL_TERMS_SQL, DESCRIPTION_VOCABULARY_SQL)


def hashed_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's term counts in 10,000 hashed buckets."""
    return (TF.with_hashed_arrays(_terms(spark, tables_dir), "terms")
            .select("record_id", "buckets", "counts"))


def idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverse document frequency of every hit bucket over all records."""
    return TF.idf_table(hashed_term_counts(spark, tables_dir))


def tfidf_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's hashed buckets weighted by IDF over all records (no normalization)."""
    hashed = TF.hashing_tf("terms", "tf").transform(_terms(spark, tables_dir))
    model = TF.fit_idf(hashed, "tf", "tfidf")
    out = TP.with_vector_arrays(model.transform(hashed), "tfidf", "buckets", "weights")
    return out.select("record_id", "buckets", "weights")


def count_text_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split, training-fitted labels and vocabulary counts of labelled records."""
    prep = TP.prepare(_records(spark, tables_dir), kind="counts")
    out = TP.with_vector_arrays(prep.data, "features", "indices", "counts")
    return out.select("record_id", "is_train", "Category", "label", "indices", "counts")


_LABELLED_SQL = f"""
SELECT record_id, Category, {_BUCKET_SQL} < 70 AS is_train, {_TERMS_SQL} AS terms
FROM (SELECT DISTINCT record_id, Category, Descript FROM incident_log WHERE Category IS NOT NULL)
"""
_CLASSES_SQL = f"""
SELECT Category, row_number() OVER (ORDER BY count(*) DESC, Category) - 1 AS label
FROM ({_LABELLED_SQL}) WHERE is_train GROUP BY Category
"""
TRAIN_VOCABULARY_SQL = _vocab_sql(f"SELECT record_id, terms FROM ({_LABELLED_SQL}) WHERE is_train")
#: The same over training and test records together.
LABELLED_VOCABULARY_SQL = _vocab_sql(f"SELECT record_id, terms FROM ({_LABELLED_SQL})")

COUNT_TEXT_FEATURES_SQL = f"""
WITH a AS ({_count_arrays_sql(f"SELECT record_id, terms, is_train, Category FROM ({_LABELLED_SQL})",
                              TRAIN_VOCABULARY_SQL, ", r.is_train, r.Category")}),
cls AS ({_CLASSES_SQL})
SELECT a.record_id, a.is_train, a.Category, CAST(cls.label AS DOUBLE) AS label, a.indices, a.counts
FROM a LEFT JOIN cls USING (Category)
"""


def tfidf_text_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split, labels and hashed TF-IDF weights with IDF fitted on training records."""
    prep = TP.prepare(_records(spark, tables_dir), kind="tfidf")
    out = TP.with_vector_arrays(prep.data, "features", "buckets", "weights")
    return out.select("record_id", "is_train", "Category", "label", "buckets", "weights")
