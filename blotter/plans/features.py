"""Feature jobs: scaling, codes, class labels, split and chi-squared relevance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.split import md5_bucket
from blotter.operators import features as FE
from blotter.sources.tables import distinct_records, read_incident_log

CODED_COLUMNS = ["Dates", "DayOfWeek", "PdDistrict", "Resolution", "Address", "Category"]
CATEGORICAL_FEATURES = ["DayOfWeek", "PdDistrict", "Resolution", "Address"]


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_records(read_incident_log(spark, tables_dir))


def coordinate_minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located records' X and Y scaled to [0, 1] over the whole table."""
    located = (_records(spark, tables_dir).where(F.col("X").isNotNull() & F.col("Y").isNotNull())
               .select("record_id", "X", "Y"))
    return (FE.min_max_scale(located, ["X", "Y"])
            .select("record_id", F.col("X_scaled").alias("x_scaled"), F.col("Y_scaled").alias("y_scaled")))


COORDINATE_MINMAX_SCALE_SQL = """
WITH d AS (SELECT DISTINCT record_id, X, Y FROM incident_log WHERE X IS NOT NULL AND Y IS NOT NULL),
m AS (SELECT min(X) ax, max(X) bx, min(Y) ay, max(Y) b_y FROM d)
SELECT record_id,
       CASE WHEN bx = ax THEN 0.0 ELSE (X - ax) / (bx - ax) END AS x_scaled,
       CASE WHEN b_y = ay THEN 0.0 ELSE (Y - ay) / (b_y - ay) END AS y_scaled
FROM d, m
"""


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible 70/30 split by an md5 bucket of each record_id."""
    bucket = md5_bucket(F.col("record_id"))
    return (read_incident_log(spark, tables_dir).select("record_id").distinct()
            .select("record_id", bucket.alias("bucket"), (bucket < 70).alias("is_train")))


TRAIN_TEST_SPLIT_SQL = """
SELECT record_id, bucket, bucket < 70 AS is_train FROM (
  SELECT DISTINCT record_id,
         CAST(CAST('0x' || substr(md5('100:' || CAST(record_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 AS INTEGER) AS bucket
  FROM incident_log)
"""


def category_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric class label per category: 0.0 for the most frequent, ties by text."""
    codes = FE.frequency_codes(_records(spark, tables_dir), ["Category"])
    return codes.select(F.col("value").alias("Category"), "n", F.col("code").cast("double").alias("label"))


CATEGORY_LABEL_INDEX_SQL = """
SELECT Category, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, Category) - 1 AS DOUBLE) AS label
FROM (SELECT DISTINCT record_id, Category FROM incident_log)
WHERE Category IS NOT NULL GROUP BY Category
"""


def categorical_indexes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency-ordered codes of every value of the six coded columns."""
    return FE.frequency_codes(_records(spark, tables_dir), CODED_COLUMNS)


def _codes_sql(columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS \"column\", {c} AS value, count(*) AS n, "
        f"CAST(row_number() OVER (ORDER BY count(*) DESC, {c}) - 1 AS INTEGER) AS code "
        f"FROM (SELECT DISTINCT record_id, {c} FROM incident_log) WHERE {c} IS NOT NULL GROUP BY {c}"
        for c in columns)


CATEGORICAL_INDEXES_SQL = _codes_sql(CODED_COLUMNS)


def _location_scores(records: DataFrame) -> DataFrame:
    kept = records.where(F.col("Category").isNotNull() & F.col("X").isNotNull() & F.col("Y").isNotNull())
    scaled = FE.min_max_scale(kept.select("Category", "X", "Y"), ["X", "Y"])
    return (FE.chi2_scores(scaled.select("Category", F.col("X_scaled").alias("X"), F.col("Y_scaled").alias("Y")),
                           ["X", "Y"], "Category"))


def chi2_location_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-squared relevance of scaled X and Y to the category."""
    return _location_scores(_records(spark, tables_dir))


def _chi2_sql(long_rows: str) -> str:
    """Chi-squared score per feature of rows (feature, Category, v)."""
    return f"""
WITH l AS ({long_rows}),
c AS (SELECT feature, Category, sum(v) AS o, count(*) AS n FROM l GROUP BY ALL),
t AS (SELECT feature, o, n, sum(n) OVER (PARTITION BY feature) AS nn,
             sum(o) OVER (PARTITION BY feature) AS s FROM c)
SELECT feature, CASE WHEN max(s) = 0 THEN NULL
                     ELSE sum(power(o - n / nn * s, 2) / (n / nn * s)) END AS score
FROM t GROUP BY feature
"""


CHI2_LOCATION_SCORES_SQL = _chi2_sql("""
WITH d AS (SELECT DISTINCT record_id, Category, X, Y FROM incident_log
           WHERE Category IS NOT NULL AND X IS NOT NULL AND Y IS NOT NULL),
m AS (SELECT min(X) ax, max(X) bx, min(Y) ay, max(Y) b_y FROM d),
f AS (SELECT Category, CASE WHEN bx = ax THEN 0.0 ELSE (X - ax) / (bx - ax) END AS fx,
             CASE WHEN b_y = ay THEN 0.0 ELSE (Y - ay) / (b_y - ay) END AS fy FROM d, m)
SELECT 'X' AS feature, Category, fx AS v FROM f UNION ALL SELECT 'Y', Category, fy FROM f""")


def _categorical_scores(records: DataFrame) -> DataFrame:
    codes = FE.frequency_codes(records, CATEGORICAL_FEATURES)
    kept = records.where(F.col("Category").isNotNull())
    for c in CATEGORICAL_FEATURES:
        kept = kept.where(F.col(c).isNotNull())
    return FE.chi2_from_sums(FE.code_sums(kept, codes, CATEGORICAL_FEATURES, "Category"))


def chi2_categorical_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-squared relevance of the weekday, district, resolution and address codes."""
    return _categorical_scores(_records(spark, tables_dir))


CHI2_CATEGORICAL_SCORES_SQL = _chi2_sql(f"""
WITH codes AS ({_codes_sql(CATEGORICAL_FEATURES)}),
d AS (SELECT DISTINCT record_id, Category, DayOfWeek, PdDistrict, Resolution, Address FROM incident_log
      WHERE Category IS NOT NULL AND DayOfWeek IS NOT NULL AND PdDistrict IS NOT NULL
        AND Resolution IS NOT NULL AND Address IS NOT NULL),
u AS (SELECT Category, 'DayOfWeek' AS feature, DayOfWeek AS value FROM d
      UNION ALL SELECT Category, 'PdDistrict', PdDistrict FROM d
      UNION ALL SELECT Category, 'Resolution', Resolution FROM d
      UNION ALL SELECT Category, 'Address', Address FROM d)
SELECT u.feature, u.Category, CAST(c.code AS DOUBLE) AS v
FROM u JOIN codes c ON c."column" = u.feature AND c.value = u.value""")


def feature_relevance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of location (k = 2) and categorical codes (k = 4), ranked and selected per group."""
    records = _records(spark, tables_dir)
    scores = (_location_scores(records).withColumn("group", F.lit("location"))
              .unionByName(_categorical_scores(records).withColumn("group", F.lit("categorical"))))
    return FE.select_k_best(scores, {"location": 2, "categorical": 4})


def select_k_best_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The k best scored features of each group (k = 2 location, 4 categorical)."""
    return feature_relevance_report(spark, tables_dir)


FEATURE_RELEVANCE_REPORT_SQL = f"""
WITH s AS (SELECT 'location' AS "group", * FROM ({CHI2_LOCATION_SCORES_SQL})
           UNION ALL SELECT 'categorical', * FROM ({CHI2_CATEGORICAL_SCORES_SQL})),
r AS (SELECT "group", feature, score,
             CAST(row_number() OVER (PARTITION BY "group" ORDER BY score DESC NULLS LAST, feature) AS INTEGER) AS rank
      FROM s)
SELECT "group", feature, score, rank,
       rank <= CASE WHEN "group" = 'location' THEN 2 ELSE 4 END AS selected FROM r
"""
SELECT_K_BEST_FEATURES_SQL = FEATURE_RELEVANCE_REPORT_SQL
