"""Profile of the incident export: sizes, summaries, frequencies and shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.dates import parse_event_time, time_of_day
from blotter.operators import incidents
from blotter.operators import profile as P
from blotter.operators.rows import with_row_index, zip_rows
from blotter.session import ensure_checkpoint_dir, job_dir, new_version, source_tag
from blotter.sources.tables import distinct_records, read_incident_log

# Exact-pattern read of Dates in DuckDB, used by the SQL checks below.
_EVENT_TIME_SQL = (r"CASE WHEN regexp_full_match(Dates, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') "
                   r"THEN try_strptime(Dates, '%Y-%m-%d %H:%M:%S') END")


def _typed(incidents: DataFrame) -> DataFrame:
    t = parse_event_time(F.col("Dates"))
    return incidents.select(
        "record_id", t.alias("event_time"), F.month(t).alias("event_month"),
        "Category", "Descript", "DayOfWeek", "PdDistrict", "Resolution", "Address", "X", "Y",
        t.isNotNull().alias("date_ok"), "Dates")


def incident_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed incident table: event times read, month added, doubles kept.

    Writes the typed table and, as a side output, the rows whose ``Dates``
    cannot be read (with all their original columns). Returns the typed table.
    """
    out = new_version(job_dir(spark, "incident_load", source_tag(tables_dir)))
    typed = _typed(read_incident_log(spark, tables_dir))
    typed.drop("Dates").write.parquet(f"{out}/typed")
    (typed.where(~F.col("date_ok"))
     .select("record_id", "Dates", "Category", "Descript", "DayOfWeek", "PdDistrict",
             "Resolution", "Address", "X", "Y")
     .write.parquet(f"{out}/rejects"))
    return spark.read.parquet(f"{out}/typed")


INCIDENT_LOAD_SQL = f"""
SELECT record_id, {_EVENT_TIME_SQL} AS event_time,
       CAST(month({_EVENT_TIME_SQL}) AS INTEGER) AS event_month,
       Category, Descript, DayOfWeek, PdDistrict, Resolution, Address, X, Y,
       ({_EVENT_TIME_SQL}) IS NOT NULL AS date_ok
FROM incident_log
"""


def parse_incident_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record: ``Dates`` read as a local timestamp and its month."""
    t = parse_event_time(F.col("Dates"))
    return (distinct_records(read_incident_log(spark, tables_dir).select("record_id", "Dates"))
            .select("record_id", "Dates", t.alias("event_time"), F.month(t).alias("event_month")))


PARSE_INCIDENT_DATES_SQL = f"""
SELECT DISTINCT record_id, Dates, {_EVENT_TIME_SQL} AS event_time,
       CAST(month({_EVENT_TIME_SQL}) AS INTEGER) AS event_month
FROM incident_log
"""


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of the incident table."""
    return P.table_shape(read_incident_log(spark, tables_dir))


TABLE_SHAPE_SQL = "SELECT count(*) AS n_rows, CAST(10 AS INTEGER) AS n_columns FROM incident_log"


def coordinate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of X and Y."""
    return P.describe(read_incident_log(spark, tables_dir), ["X", "Y"], exact=True)


COORDINATE_SUMMARY_SQL = """
WITH v AS (SELECT 'X' AS "column", X AS value FROM incident_log
           UNION ALL SELECT 'Y', Y FROM incident_log),
s AS (SELECT "column", CAST(count(value) AS DOUBLE) AS "count", avg(value) AS "mean",
             stddev_samp(value) AS "std", min(value) AS "min",
             quantile_cont(value, 0.25) AS "25%", quantile_cont(value, 0.5) AS "50%",
             quantile_cont(value, 0.75) AS "75%", max(value) AS "max"
      FROM v GROUP BY "column")
SELECT "column", statistic, value FROM s
UNPIVOT INCLUDE NULLS (value FOR statistic IN ("count", "mean", "std", "min", "25%", "50%", "75%", "max"))
"""


def coordinate_summary_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The coordinate summary with single-pass approximate quartiles (1e-4 rank error)."""
    return P.describe(read_incident_log(spark, tables_dir), ["X", "Y"], exact=False)


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per category, most frequent first."""
    return P.ranked_counts(read_incident_log(spark, tables_dir), "Category")


CATEGORY_COUNTS_SQL = """
SELECT Category, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, Category) AS INTEGER) AS rank
FROM incident_log WHERE Category IS NOT NULL GROUP BY Category
"""


def description_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per exact description text (null is a group), most frequent first."""
    return P.ranked_counts(read_incident_log(spark, tables_dir), "Descript", dropna=False)


DESCRIPTION_COUNTS_SQL = """
SELECT Descript, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, Descript ASC NULLS LAST) AS INTEGER) AS rank
FROM incident_log GROUP BY Descript
"""


def resolution_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per resolution, most frequent first."""
    return P.ranked_counts(read_incident_log(spark, tables_dir), "Resolution")


RESOLUTION_COUNTS_SQL = """
SELECT Resolution, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, Resolution) AS INTEGER) AS rank
FROM incident_log WHERE Resolution IS NOT NULL GROUP BY Resolution
"""


def weekday_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of incidents on each stored day of the week."""
    return P.with_share(P.value_counts(read_incident_log(spark, tables_dir), "DayOfWeek"))


WEEKDAY_SHARES_SQL = """
SELECT DayOfWeek, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM incident_log WHERE DayOfWeek IS NOT NULL GROUP BY DayOfWeek
"""


def top_category_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 most frequent categories and each one's share among them."""
    return P.with_share(P.top_values(read_incident_log(spark, tables_dir), "Category", 25))


TOP_CATEGORY_SHARES_SQL = """
WITH r AS (SELECT Category, count(*) AS n,
                  CAST(row_number() OVER (ORDER BY count(*) DESC, Category) AS INTEGER) AS rank
           FROM incident_log WHERE Category IS NOT NULL GROUP BY Category)
SELECT Category, n, rank, n / sum(n) OVER () AS share FROM r WHERE rank <= 25
"""


def incidents_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per month of year, all years pooled; unreadable dates left out."""
    df = read_incident_log(spark, tables_dir).select(parse_event_time(F.col("Dates")).alias("t"))
    return P.counts_by_month(df, "t")


INCIDENTS_BY_MONTH_SQL = f"""
SELECT CAST(month(t) AS INTEGER) AS month, count(*) AS n
FROM (SELECT {_EVENT_TIME_SQL} AS t FROM incident_log) WHERE t IS NOT NULL GROUP BY 1
"""


def category_district_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts for every category and district pair, zeros included."""
    return P.crosstab(read_incident_log(spark, tables_dir), "Category", "PdDistrict")


CATEGORY_DISTRICT_CROSSTAB_SQL = """
WITH f AS (SELECT Category, PdDistrict FROM incident_log
           WHERE Category IS NOT NULL AND PdDistrict IS NOT NULL),
n AS (SELECT Category, PdDistrict, count(*) AS n FROM f GROUP BY ALL)
SELECT c.Category, d.PdDistrict, coalesce(n.n, 0) AS n
FROM (SELECT DISTINCT Category FROM f) c CROSS JOIN (SELECT DISTINCT PdDistrict FROM f) d
LEFT JOIN n ON n.Category = c.Category AND n.PdDistrict = d.PdDistrict
"""


def category_district_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each category, the share of its incidents in each district."""
    return P.crosstab_shares(category_district_crosstab(spark, tables_dir), "Category")


CATEGORY_DISTRICT_SHARES_SQL = f"""
WITH g AS ({CATEGORY_DISTRICT_CROSSTAB_SQL})
SELECT Category, PdDistrict, n,
       CASE WHEN sum(n) OVER (PARTITION BY Category) > 0
            THEN n / sum(n) OVER (PARTITION BY Category) ELSE 0 END AS share
FROM g
"""


def distinct_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct category values, null included when present."""
    return read_incident_log(spark, tables_dir).select("Category").distinct()


DISTINCT_CATEGORIES_SQL = "SELECT DISTINCT Category FROM incident_log"


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per column of the incident table, with the row count."""
    return P.null_counts(read_incident_log(spark, tables_dir))


_COLUMNS = ["record_id", "Dates", "Category", "Descript", "DayOfWeek", "PdDistrict",
            "Resolution", "Address", "X", "Y"]
NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", CAST({i + 1} AS INTEGER) AS position, "
    f"count(*) - count({c}) AS n_null, count(*) AS n_rows FROM incident_log"
    for i, c in enumerate(_COLUMNS))


def top_times_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent clock times of readable incident times."""
    df = read_incident_log(spark, tables_dir).select(
        time_of_day(parse_event_time(F.col("Dates"))).alias("time_of_day"))
    return P.top_values(df, "time_of_day", 20)


TOP_TIMES_OF_DAY_SQL = f"""
WITH c AS (SELECT strftime({_EVENT_TIME_SQL}, '%H:%M:%S') AS time_of_day, count(*) AS n
           FROM incident_log WHERE ({_EVENT_TIME_SQL}) IS NOT NULL GROUP BY 1),
r AS (SELECT time_of_day, n, CAST(row_number() OVER (ORDER BY n DESC, time_of_day) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 20
"""


def category_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per category and hour of day, zeros included; unreadable times are left out."""
    incidents = read_incident_log(spark, tables_dir)
    # A time that parses has its hour at a fixed place; no time zone is involved.
    read = (incidents.where(F.col("Category").isNotNull() & parse_event_time(F.col("Dates")).isNotNull())
            .groupBy("Category", F.substring("Dates", 12, 2).cast("int").alias("hour")).agg(F.count(F.lit(1)).alias("n")))
    by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "n")))
    return (read.groupBy("Category").agg(by_hour.alias("by_hour"))
            .select("Category", "by_hour", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
            .select("Category", "hour", F.coalesce(F.col("by_hour")[F.col("hour")], F.lit(0)).cast("long").alias("n")))


CATEGORY_HOUR_PROFILE_SQL = f"""
WITH r AS (SELECT Category, CAST(hour({_EVENT_TIME_SQL}) AS INTEGER) AS hour
           FROM incident_log WHERE Category IS NOT NULL AND ({_EVENT_TIME_SQL}) IS NOT NULL),
c AS (SELECT DISTINCT Category FROM r), h AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24))
SELECT Category, hour, count(r.hour) AS n FROM c CROSS JOIN h LEFT JOIN r USING (Category, hour) GROUP BY ALL
"""


def preview_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five export rows by record_id."""
    return P.preview(read_incident_log(spark, tables_dir), 5, ["record_id"])


PREVIEW_RECORDS_SQL = """
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY record_id) AS INTEGER) AS row_number, *
               FROM incident_log) WHERE row_number <= 5
"""


def top_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 addresses with the most incidents."""
    return P.top_values(read_incident_log(spark, tables_dir), "Address", 15)


TOP_ADDRESSES_SQL = """
WITH r AS (SELECT Address, count(*) AS n,
                  CAST(row_number() OVER (ORDER BY count(*) DESC, Address) AS INTEGER) AS rank
           FROM incident_log WHERE Address IS NOT NULL GROUP BY Address)
SELECT * FROM r WHERE rank <= 15
"""


def top_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent description texts (null is a group)."""
    return P.top_values(read_incident_log(spark, tables_dir), "Descript", 20, dropna=False)


TOP_DESCRIPTIONS_SQL = f"SELECT * FROM ({DESCRIPTION_COUNTS_SQL}) WHERE rank <= 20"


def row_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number the export rows 1, 2, ... in record_id order, distributed."""
    rows = read_incident_log(spark, tables_dir).select("record_id")
    return with_row_index(rows, ["record_id"]).select("row_idx", "record_id")


ROW_INDEX_SQL = "SELECT row_number() OVER (ORDER BY record_id) AS row_idx, record_id FROM incident_log"


def zip_cluster_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attach a separately built label list to located points by row position.

    Points (X, Y) and labels (the district of each located row) are two
    tables sharing only their order; both are numbered and joined on it.
    """
    located = read_incident_log(spark, tables_dir).where(F.col("X").isNotNull() & F.col("Y").isNotNull())
    points = located.select("record_id", "X", "Y")
    labels = located.select(F.col("record_id").alias("label_order"), F.col("PdDistrict").alias("label"))
    return (zip_rows(points, labels, ["record_id"], ["label_order"])
            .select("row_idx", "X", "Y", "label"))


ZIP_CLUSTER_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY record_id) AS row_idx, X, Y, PdDistrict AS label
FROM incident_log WHERE X IS NOT NULL AND Y IS NOT NULL
"""


def incident_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All profile figures as one long table; each section is also written on its own.

    Sections: shape, summary, category, resolution, top_address, weekday,
    top_category, month, district_share. Columns: section, item, item2, n, value.
    The frequency sections come from one grouping-sets aggregation (one scan,
    one shuffle of partial counts), checkpointed and shared by all sections;
    the coordinate summary needs its own sorted pass for exact quartiles.
    """
    incidents = read_incident_log(spark, tables_dir)
    rows = incidents.select("Category", "Resolution", "Address", "DayOfWeek", "PdDistrict",
                            F.month(parse_event_time(F.col("Dates"))).alias("month"))
    ensure_checkpoint_dir(spark)
    counts = P.grouped_counts(rows, {
        "category": ["Category"], "resolution": ["Resolution"], "address": ["Address"],
        "weekday": ["DayOfWeek"], "month": ["month"], "district": ["Category", "PdDistrict"],
    }).checkpoint(eager=True)

    def group(name: str, *cols: str) -> DataFrame:
        out = counts.where(F.col("grouping") == name)
        for c in cols:
            out = out.where(F.col(c).isNotNull())
        return out.select(*cols, "n")

    def long(df: DataFrame, section: str, item, item2=None, n=None, value=None) -> DataFrame:
        lit_null = lambda t: F.lit(None).cast(t)
        return df.select(
            F.lit(section).alias("section"),
            item.cast("string").alias("item"),
            (item2 if item2 is not None else lit_null("string")).cast("string").alias("item2"),
            (n if n is not None else lit_null("bigint")).cast("bigint").alias("n"),
            (value if value is not None else lit_null("double")).cast("double").alias("value"))

    shape = counts.where(F.col("grouping") == "category").agg(
        F.sum("n").alias("n_rows"), F.lit(len(incidents.columns)).alias("n_columns"))
    top_address = group("address", "Address").orderBy(F.col("n").desc(), "Address").limit(15)
    top_address = top_address.select("Address", "n", F.row_number().over(
        Window.orderBy(F.col("n").desc(), "Address")).alias("rank"))
    top_category = group("category", "Category").orderBy(F.col("n").desc(), "Category").limit(25)
    grid = P.crosstab(group("district", "Category", "PdDistrict"), "Category", "PdDistrict", count_col="n")
    sections = {
        "shape": long(shape, "shape", F.lit("rows"), n=F.col("n_rows")).unionByName(
            long(shape, "shape", F.lit("columns"), n=F.col("n_columns"))),
        "summary": long(coordinate_summary(spark, tables_dir), "summary", F.col("column"),
                        F.col("statistic"), value=F.col("value")),
        "category": long(group("category", "Category"), "category", F.col("Category"), n=F.col("n")),
        "resolution": long(group("resolution", "Resolution"), "resolution", F.col("Resolution"), n=F.col("n")),
        "top_address": long(top_address, "top_address", F.col("Address"), n=F.col("n"), value=F.col("rank")),
        "weekday": long(P.with_share(group("weekday", "DayOfWeek")), "weekday", F.col("DayOfWeek"),
                        n=F.col("n"), value=F.col("share")),
        "top_category": long(P.with_share(top_category), "top_category", F.col("Category"),
                             n=F.col("n"), value=F.col("share")),
        "month": long(group("month", "month"), "month", F.col("month"), n=F.col("n")),
        "district_share": long(P.crosstab_shares(grid, "Category"), "district_share", F.col("Category"),
                               F.col("PdDistrict"), n=F.col("n"), value=F.col("share")),
    }
    out = new_version(job_dir(spark, "incident_profile", source_tag(tables_dir)))
    result = None
    for name, df in sections.items():
        df.write.parquet(f"{out}/{name}")
        part = spark.read.parquet(f"{out}/{name}")
        result = part if result is None else result.unionByName(part)
    return result


INCIDENT_PROFILE_SQL = f"""
WITH shape AS ({TABLE_SHAPE_SQL}), summ AS ({COORDINATE_SUMMARY_SQL}),
cat AS ({CATEGORY_COUNTS_SQL}), res AS ({RESOLUTION_COUNTS_SQL}), addr AS ({TOP_ADDRESSES_SQL}),
wk AS ({WEEKDAY_SHARES_SQL}), tc AS ({TOP_CATEGORY_SHARES_SQL}), mon AS ({INCIDENTS_BY_MONTH_SQL}),
ds AS ({CATEGORY_DISTRICT_SHARES_SQL})
SELECT 'shape' AS section, 'rows' AS item, CAST(NULL AS VARCHAR) AS item2, n_rows AS n, CAST(NULL AS DOUBLE) AS value FROM shape
UNION ALL SELECT 'shape', 'columns', NULL, n_columns, NULL FROM shape
UNION ALL SELECT 'summary', "column", statistic, NULL, value FROM summ
UNION ALL SELECT 'category', Category, NULL, n, NULL FROM cat
UNION ALL SELECT 'resolution', Resolution, NULL, n, NULL FROM res
UNION ALL SELECT 'top_address', Address, NULL, n, rank FROM addr
UNION ALL SELECT 'weekday', DayOfWeek, NULL, n, share FROM wk
UNION ALL SELECT 'top_category', Category, NULL, n, share FROM tc
UNION ALL SELECT 'month', CAST(month AS VARCHAR), NULL, n, NULL FROM mon
UNION ALL SELECT 'district_share', Category, PdDistrict, n, share FROM ds
"""


def repeated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record ids exported more than once, with the number of rows each holds."""
    return (read_incident_log(spark, tables_dir).groupBy("record_id")
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))


REPEATED_RECORDS_SQL = """
SELECT record_id, count(*) AS copies FROM incident_log GROUP BY record_id HAVING count(*) > 1
"""


def repair_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its place, or the usual place of its address where its own is unknown."""
    return incidents.repair_coordinates(distinct_records(read_incident_log(spark, tables_dir)))
