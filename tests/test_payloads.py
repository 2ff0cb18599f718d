"""Payload decoding against a plain Python JSON reading of every line."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from blotter.plans import payloads as J
from blotter.sources import payloads as PL
from blotter.sources.tables import read_payload_lines


class Obj(list):
    pass


def _collapse(pairs):
    order, last = [], {}
    for k, v in pairs:
        if k not in last:
            order.append(k)
        last[k] = v
    return [(k, last[k]) for k in order]


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        return v
    return "<nested>"


def expected_records(line_id, payload):
    """(records, bad): Python's reading of one line."""
    if payload is None or payload == "":
        return [], True
    try:
        obj = json.loads(payload, object_pairs_hook=Obj)
    except ValueError:
        return [], True
    if not isinstance(obj, Obj) or any(not isinstance(v, Obj) for _, v in obj):
        return [], True
    out = []
    for pos, (_, rec) in enumerate(_collapse(obj)):
        out.append((line_id, pos, [_text(v) for _, v in _collapse(rec)]))
    return out, False


def _norm_values(values):
    out = []
    for v in values:
        if v is None or v == "<nested>":
            out.append(v)
            continue
        try:
            out.append(float(v) if not isinstance(v, float) else v)
        except ValueError:
            out.append(v)
    return out


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_decode_matches_python_json(spark, which):
    import os
    tables = os.path.join(os.environ["TEST_DATA_DIR"], which)
    lines = read_payload_lines(spark, tables).collect()
    want, bad = [], set()
    for r in lines:
        recs, is_bad = expected_records(r["line_id"], r["payload"])
        want += recs
        if is_bad:
            bad.add(r["line_id"])
    got = J.decode_payloads(spark, tables).collect()
    got_map = {(r["line_id"], r["position"]): r for r in got}
    assert len(got) == len(want)
    for line_id, pos, values in want:
        row = got_map[(line_id, pos)]
        assert row["n_values"] == len(values)
        g = _norm_values(row["values"])
        w = _norm_values(values)
        for a, b in zip(g, w):
            if b == "<nested>":
                continue
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-12) or (math.isnan(a) and math.isnan(b))
            else:
                assert a == b
    rej = PL.rejects(read_payload_lines(spark, tables))
    assert {r["line_id"] for r in rej.where(F.col("reason") == "bad_line").collect()} == bad
    n_wrong = sum(1 for _, _, v in want if len(v) != 9)
    assert rej.where(F.col("reason") == "wrong_width").count() == n_wrong


def test_small_cases(spark):
    # Made-up payload lines: junk, an empty object, a null member and repeated keys.
    rows = [(1, "oops"), (2, "{}"), (3, '{"0": null}'), (4, '{"0": {"a": "x", "b": "y", "a": "z"}}'),
            (5, '{"0": {"a": 1}, "1": {"a": "1", "b": "2", "c": "3", "d": "4", "e": "5", "f": "6", "g": "7", "h": "8"}}')]
    lines = spark.createDataFrame(rows, "line_id long, payload string")
    recs = {(r["line_id"], r["position"]): r["values"] for r in PL.decode_records(lines).collect()}
    assert recs == {(4, 0): ["z", "y"], (5, 0): ["1"], (5, 1): ["1", "2", "3", "4", "5", "6", "7", "8"]}
    rej = {(r["line_id"], r["position"], r["reason"]) for r in PL.rejects(lines).collect()}
    assert rej == {(1, None, "bad_line"), (3, None, "bad_line"), (4, 0, "wrong_width"),
                   (5, 0, "wrong_width"), (5, 1, "wrong_width")}


def test_coordinates_cast(spark):
    df = spark.createDataFrame([(" -110.5 ",), ("x",), (None,), ("1e-05",), ("1.5d",)], "t string")
    got = [r[0] for r in df.select(PL.to_number(F.col("t"))).collect()]
    assert got == [-110.5, None, None, 1e-05, None]


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_replays_match_sql(spark, which):
    import os
    from tests.compare import assert_same
    tables = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same(J.payload_replays(spark, tables), J.PAYLOAD_REPLAYS_SQL, tables)


def test_only_whole_valid_json_lines_are_read(spark):
    """Lines made up for the test: one good object, and text that lenient parsers take for one."""
    good = '{"0": {"a": "x"}}'
    bad = [good + " junk", good + good, good + "]", good + "," + good, "{'0': {'a': 'x'}}", '{"0": {"a": NaN}}',
           "[" + good + "]", "null", "", '{"0": 1}', None]
    lines = spark.createDataFrame([(i, x) for i, x in enumerate([good, " " + good + " ", "{}"] + bad)],
                                  "line_id long, payload string")
    from blotter.sources import payloads
    ok = {r["line_id"] for r in payloads.parse_lines(lines).where("line_ok").collect()}
    assert ok == {0, 1, 2}


def test_numbers_are_trimmed_of_all_white_space(spark):
    from pyspark.sql import functions as F

    from blotter.sources import payloads
    df = spark.createDataFrame([("\t 1.5\r\n",), ("\u00a02\u2003",), ("1 5",), ("",)], "t string")
    assert [r[0] for r in df.select(payloads.to_number(F.col("t"))).collect()] == [1.5, 2.0, None, None]


def test_only_rejected_records_become_rows(spark):
    # Made-up payload: 300 good records and one with a single value.
    nine = {f"feature{i}": "x" for i in range(9)}
    payload = json.dumps({str(i): nine for i in range(300)} | {"300": {"feature0": "x"}})
    lines = spark.createDataFrame([(1, payload), (2, None)], "line_id long, payload string")
    rejected = PL.rejects(lines)
    assert rejected._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    rows = {r.line_id: r for r in rejected.collect()}
    assert rows[1][1:] == (300, "wrong_width", 1, payload) and rows[2][1:] == (None, "bad_line", None, None)
