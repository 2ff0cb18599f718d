"""Compare a Spark result with SQL run by DuckDB over the same parquet tables."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = ["incident_log", "payload_lines", "batch_metrics"]


def duck(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same(spark_df, sql: str, tables_dir: str, columns: list[str] | None = None):
    got_rows = [tuple(r) for r in spark_df.collect()]
    if columns is not None:
        assert spark_df.columns == columns, spark_df.columns
    want_rows = duck(sql, tables_dir)
    got, want = normalize(got_rows), normalize(want_rows)
    if got != want and _close(got_rows, want_rows):
        return
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ: {len(got_rows)} vs {len(want_rows)}\n"
                             f"only in spark: {extra}\nonly in sql: {missing}")


def _coarse(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 3)
    if isinstance(v, (list, tuple)):
        return tuple(_coarse(x) for x in v)
    return _norm(v)


def _same(a, b) -> bool:
    a, b = _norm_raw(a), _norm_raw(b)
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def _norm_raw(v):
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_raw(x) for x in v)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    if hasattr(v, "item"):
        return _norm_raw(v.item())
    return v


def _close(got_rows, want_rows) -> bool:
    """Rows equal up to a small relative error, matched after sorting on coarsely rounded values."""
    if len(got_rows) != len(want_rows):
        return False
    key = lambda r: repr(tuple(_coarse(v) for v in r))
    return all(_same(tuple(a), tuple(b)) for a, b in zip(sorted(got_rows, key=key), sorted(want_rows, key=key)))
