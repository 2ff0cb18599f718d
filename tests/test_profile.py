"""Profile jobs against their SQL statements, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from blotter.plans import profile as J
from tests.compare import assert_same, duck

CASES = [
    ("table_shape", ["n_rows", "n_columns"]),
    ("parse_incident_dates", ["record_id", "Dates", "event_time", "event_month"]),
    ("incident_load", None),
    ("coordinate_summary", ["column", "statistic", "value"]),
    ("category_counts", ["Category", "n", "rank"]),
    ("description_counts", ["Descript", "n", "rank"]),
    ("resolution_counts", ["Resolution", "n", "rank"]),
    ("weekday_shares", ["DayOfWeek", "n", "share"]),
    ("top_category_shares", ["Category", "n", "rank", "share"]),
    ("incidents_by_month", ["month", "n"]),
    ("category_district_crosstab", ["Category", "PdDistrict", "n"]),
    ("category_district_shares", ["Category", "PdDistrict", "n", "share"]),
    ("distinct_categories", ["Category"]),
    ("null_counts", ["column", "position", "n_null", "n_rows"]),
    ("top_times_of_day", ["time_of_day", "n", "rank"]),
    ("preview_records", None),
    ("top_addresses", ["Address", "n", "rank"]),
    ("top_descriptions", ["Descript", "n", "rank"]),
    ("row_index", ["row_idx", "record_id"]),
    ("zip_cluster_rows", ["row_idx", "X", "Y", "label"]),
    ("incident_profile", ["section", "item", "item2", "n", "value"]),
    ("repeated_records", ["record_id", "copies"]),
]


@pytest.mark.parametrize("name,columns", CASES)
def test_matches_sql_on_odd_rows(spark, odd, name, columns):
    assert_same(getattr(J, name)(spark, odd), getattr(J, name.upper() + "_SQL"), odd, columns)


@pytest.mark.parametrize("name", ["category_counts", "coordinate_summary", "category_district_shares"])
def test_matches_sql_at_sf001(spark, sf001, name):
    assert_same(getattr(J, name)(spark, sf001), getattr(J, name.upper() + "_SQL"), sf001)


def test_approximate_quartiles_within_rank_bracket(spark, odd):
    got = {(r["column"], r["statistic"]): r["value"]
           for r in J.coordinate_summary_approx(spark, odd).collect()}
    for col in ["X", "Y"]:
        values = sorted(v[0] for v in duck(f"SELECT {col} FROM incident_log WHERE {col} IS NOT NULL", odd))
        n = len(values)
        for name, p in [("25%", 0.25), ("50%", 0.5), ("75%", 0.75)]:
            v = got[(col, name)]
            le = sum(1 for x in values if x <= v)
            lt = sum(1 for x in values if x < v)
            assert lt - 0.01 * n <= p * n <= le + 0.01 * n
        assert got[(col, "count")] == n


def test_crosstab_of_very_many_columns(spark):
    from blotter.operators import profile as P
    df = spark.range(12_000).selectExpr("if(id % 2 = 0, 'A', 'B') AS Category", "string(id) AS PdDistrict")
    grid = P.crosstab(df, "Category", "PdDistrict")
    assert grid.selectExpr("count(*)", "sum(n)", "max(n)").first() == (24_000, 12_000, 1)
