"""Decoding the stream's JSON payload lines into incident records.

A payload line is one JSON object whose members are records; each record is
an object whose member values are the incident fields in order (member names
carry no meaning). Decoding is a single ``from_json`` into a map of maps plus
higher-order array functions, so it runs inside the JVM with no Python.
JSON objects may repeat a member name: the later value wins and keeps the
earlier member's place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.sources.tables import INCIDENT_FIELDS

PAYLOAD_JSON_SCHEMA = "array<map<string,map<string,string>>>"
# Text that only lenient parsers take for JSON is refused.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.
NUMBER_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def collapse_repeated_keys(entries: Column) -> Column:
    """Entries (key, value) with each key once, at its first place, holding its last value.

    Objects without a repeated key (the usual case) pass through unchanged;
    only objects that do repeat a key pay for the pairwise comparison.
    """
    keys = F.transform(entries, lambda e: e["key"])
    tagged = F.transform(entries, lambda e, i: F.struct(
        i.alias("i"), e["key"].alias("key"),
        F.element_at(F.filter(entries, lambda x: x["key"] == e["key"]), -1)["value"].alias("value")))
    collapsed = F.transform(F.filter(tagged, lambda s: F.array_position(keys, s["key"]) == s["i"] + 1),
                            lambda s: F.struct(s["key"].alias("key"), s["value"].alias("value")))
    return F.when(F.size(F.array_distinct(keys)) == F.size(entries), entries).otherwise(collapsed)


def parse_lines(lines: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``_records`` (deduplicated (key, record map) entries) and ``line_ok``.

    A line is usable when it parses as a JSON object whose members are all
    objects; ``{}`` is usable and holds no records. The parser stops after the
    first JSON value, so the line is parsed as the first of two array members.
    The second is named by the line's own checksum: it can be found there only
    if the line is one whole value.
    """
    mark = F.md5(payload)
    parsed = F.from_json(F.concat(F.lit("["), payload, F.lit(',{"'), mark, F.lit('":{}}]')), PAYLOAD_JSON_SCHEMA, STRICT_JSON)
    # The entries come out of a one-element explode: filters that the
    # optimizer infers later cannot be pushed below a generator, so each line
    # is parsed once instead of once per inferred condition.
    out = lines.select(*lines.columns, F.explode(F.array(F.struct(parsed.alias("parsed"), mark.alias("mark")))).alias("_p"))
    whole = (F.size("_p.parsed") == 2) & (F.array_join(F.map_keys(F.col("_p.parsed")[1]), ",") == F.col("_p.mark"))
    out = out.withColumn("_e", F.when(whole, F.map_entries(F.col("_p.parsed")[0]))).drop("_p")
    ok = F.col("_e").isNotNull() & ~F.exists(F.col("_e"), lambda e: e["value"].isNull())
    return (out.withColumn("line_ok", F.coalesce(ok, F.lit(False)))
            .withColumn("_records", F.when(F.col("line_ok"), collapse_repeated_keys(F.col("_e"))))
            .drop("_e"))


def decode_records(lines: DataFrame, keep: list[str] | None = None, payload: str = "payload") -> DataFrame:
    """One row per record of each usable line: keep..., position, n_values, values.

    ``values`` are the record's member values in document order: JSON text
    as unescaped text, null as null, numbers as decimal text and booleans as
    ``true``/``false``.
    """
    keep = keep if keep is not None else ["line_id"]
    parsed = parse_lines(lines, payload).where("line_ok")
    exploded = parsed.select(*keep, F.posexplode("_records").alias("position", "_rec"))
    inner = exploded.select(*keep, "position", F.map_entries(F.col("_rec")["value"]).alias("_ie"))
    values = F.transform(collapse_repeated_keys(F.col("_ie")), lambda e: e["value"])
    return inner.select(*keep, F.col("position").cast("int").alias("position"),
                        F.size(values).cast("int").alias("n_values"), values.alias("values"))


def bind(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Nine-value records with their values named by place (all kept as text)."""
    keep = keep if keep is not None else ["line_id"]
    return records.where(F.col("n_values") == len(INCIDENT_FIELDS)).select(
        *keep, "position", *[F.col("values")[i].alias(name) for i, name in enumerate(INCIDENT_FIELDS)])


def to_number(text: Column) -> Column:
    """Decimal text (surrounding white space trimmed) as a double; anything else gives null."""
    t = F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def rejects(lines: DataFrame, payload: str = "payload") -> DataFrame:
    """Unusable lines ('bad_line') and records of other than nine values ('wrong_width').

    Records are measured inside their line. Only those rejected become rows, so
    the line's text is copied for them alone.
    """
    none = F.lit(None).cast("int")
    bad = F.array(F.struct(none.alias("position"), F.lit("bad_line").alias("reason"), none.alias("n_values")))
    widths = F.transform("_records", lambda r, i: F.struct(
        i.cast("int").alias("position"), F.lit("wrong_width").alias("reason"),
        F.size(F.array_distinct(F.map_keys(r["value"]))).alias("n_values")))
    wrong = F.filter(widths, lambda w: w["n_values"] != len(INCIDENT_FIELDS))
    found = parse_lines(lines, payload).select(
        "line_id", F.col(payload).alias("payload"), F.inline(F.when(F.col("line_ok"), wrong).otherwise(bad)))
    return found.select("line_id", "position", "reason", "n_values", "payload")


def ingest_records(lines: DataFrame, keep: list[str] | None = None, payload: str = "payload") -> DataFrame:
    """Bound records with X and Y read as doubles: the rows a records table stores."""
    keep = keep if keep is not None else ["line_id"]
    bound = bind(decode_records(lines, keep, payload), keep)
    return bound.withColumn("X", to_number(F.col("X"))).withColumn("Y", to_number(F.col("Y")))
