"""Typed parsing of raw event rows, with a quarantine for rows that fail.

Every parser returns ``(valid, rejects)``: two lazy DataFrames built from the
same input, so a job can write both in one pass over the source.  Parsing is
pure column work (``split``, ``trim``, regular expressions, ``try_cast``), so
it runs inside generated code and never fails the job on a bad row; the
``reason`` column of the rejects says which check failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (DECIMAL_PATTERN, WHOLE_NUMBER_PATTERN, parse_datetime,
                                 parse_decimal)


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """Reason text of the first failing check, or null when all pass."""
    expr = None
    for ok, reason in reversed(checks):
        cond = ~F.coalesce(ok, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else F.when(cond, F.lit(reason)).otherwise(expr)
    return expr


# ---------------------------------------------------------------- sensor messages

def read_sensor_lines(df: DataFrame, value: str = "value") -> DataFrame:
    """Split ``id, epoch_seconds, temperature`` lines into ``sensor_id``, ``event_time`` and ``temperature``.

    Fields are split on commas and trimmed; further fields are ignored.  A
    line is valid when it has at least three fields, the first is not empty,
    the second is an integer and the third a decimal number; otherwise
    ``reason`` tells what is wrong.
    """
    f = F.transform(F.split(F.col(value), ",", -1), lambda x: F.trim(x))
    f0, f1, f2 = F.get(f, 0), F.get(f, 1), F.get(f, 2)
    secs = F.when(f1.rlike(WHOLE_NUMBER_PATTERN), f1.try_cast("bigint"))
    temp = F.when(f2.rlike(DECIMAL_PATTERN), f2.try_cast("double"))
    reason = _first_failure([
        (F.col(value).isNotNull(), "null value"),
        (F.size(f) >= 3, "fewer than three fields"),
        (f0 != "", "empty id"),
        (secs.isNotNull(), "time is not an integer"),
        (temp.isNotNull(), "temperature is not a number"),
    ])
    return df.select("*", f0.alias("sensor_id"), F.timestamp_seconds(secs).alias("event_time"),
                     temp.alias("temperature"), reason.alias("reason"))


def parse_sensor_lines(df: DataFrame, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """Valid lines with their fields, and rejected ones with every input column plus ``reason``."""
    parsed = read_sensor_lines(df, value)
    return parsed.where(F.col("reason").isNull()).drop("reason"), parsed.where(F.col("reason").isNotNull()).select(*df.columns, "reason")


def sensor_readings(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Readings from topic messages: the valid rows with their topic position."""
    valid, rejects = parse_sensor_lines(messages)
    readings = valid.select("topic", "partition_id", "message_offset", "sensor_id", "event_time",
                            "temperature", "received_at")
    quarantine = rejects.select("topic", "partition_id", "message_offset", "value", "reason")
    return readings, quarantine


# ---------------------------------------------------------------- device readings

def device_reading_fault() -> Column:
    """What is wrong with a device gateway row; null if it is valid."""
    temp = F.trim(F.col("temperature"))
    return _first_failure([
        (temp.rlike(WHOLE_NUMBER_PATTERN) & temp.try_cast("int").isNotNull(), "temperature is not a whole number"),
        (parse_datetime("reading_time").isNotNull(), "reading_time does not parse"),
    ])


def parse_device_readings(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type device gateway rows; exact repeated rows count once.

    Valid rows have a whole-number temperature (after trimming) and a
    ``yyyy-MM-dd HH:mm:ss`` reading time.  Dampness and pressure become
    decimals, or null when they do not parse, without rejecting the row.
    """
    distinct = df.dropDuplicates()
    temp = F.trim(F.col("temperature"))
    ts = parse_datetime("reading_time")
    parsed = distinct.select("*", device_reading_fault().alias("_reason"))
    valid = parsed.where(F.col("_reason").isNull()).select(
        "sensor_mac", "device_mac", temp.try_cast("int").alias("temperature"),
        parse_decimal("dampness").alias("dampness"), parse_decimal("pressure").alias("pressure"),
        ts.alias("reading_time"), "received_at", F.col("reading_time").alias("reading_time_text"),
        temp.alias("temperature_text"))
    rejects = parsed.where(F.col("_reason").isNotNull()) \
        .select(*df.columns, F.col("_reason").alias("reason"))
    return valid, rejects


# ---------------------------------------------------------------- order events

def parse_order_events(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Order rows with ``event_time`` from ``order_create_time``; exact repeats count once."""
    distinct = df.dropDuplicates()
    ts = parse_datetime("order_create_time")
    parsed = distinct.select("*", ts.alias("event_time"),
                             F.when(ts.isNull(), F.lit("order_create_time does not parse")).alias("_reason"))
    valid = parsed.where(F.col("_reason").isNull()).drop("_reason")
    rejects = parsed.where(F.col("_reason").isNotNull()).select(*df.columns, F.col("_reason").alias("reason"))
    return valid, rejects


# ---------------------------------------------------------------- JSON app logs

def json_object(line: Column) -> Column:
    """The VARIANT of a line that is one JSON object and nothing else but white space around it; otherwise null.

    The parser ignores text behind a value, so the line is parsed inside an
    array and inside an object.  No text can go on from a value in both.  Of
    repeated fields the last counts.
    """
    inside = F.variant_get(F.try_parse_json(F.concat(F.lit('{"line":'), line, F.lit("}"))), "$.line", "variant")
    listed = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    return F.when(listed.isNotNull() & F.schema_of_variant(inside).startswith("OBJECT"), inside)


def json_text(value: Column, name: str) -> Column:
    """A top-level field of a VARIANT if it is a string; otherwise null."""
    field = F.variant_get(value, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.variant_get(field, "$", "string"))


def parse_app_logs(df: DataFrame, line: str = "line") -> DataFrame:
    """Parse JSON object lines; keep rows whose object has a string field ``ch``.

    Null, malformed and truncated lines are left out.  Adds ``mid``, ``uid``,
    ``ch``, ``os``, ``vs`` (strings) and ``ts`` (long).
    """
    parsed = df.select("*", json_object(F.col(line)).alias("_v")).select("*", json_text(F.col("_v"), "ch").alias("_ch"))
    return parsed.where(F.col("_ch").isNotNull()).select(
        *df.columns, *[F.try_variant_get(F.col("_v"), f"$.{k}", "string").alias(k) for k in ("mid", "uid", "ch", "os", "vs")],
        F.try_variant_get(F.col("_v"), "$.ts", "bigint").alias("ts"))


# ---------------------------------------------------------------- generic positional records

def parse_records(df: DataFrame, fields: list[tuple[str, str]], value: str = "value",
                  sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """Positional typed parse of delimited text lines (no header, no quoting).

    ``fields`` lists ``(name, spark_type)`` in position order; fields are
    trimmed, extra fields are ignored.  A line with too few fields, or a field
    that does not convert (``try_cast``), goes to the rejects with a reason
    instead of failing the job.
    """
    parts = F.transform(F.split(F.col(value), F.lit(sep), -1), lambda x: F.trim(x))
    typed = [F.get(parts, i).try_cast(t).alias(n) for i, (n, t) in enumerate(fields)]
    checks = [(F.col(value).isNotNull(), "null line"), (F.size(parts) >= len(fields), "too few fields")]
    checks += [(F.get(parts, i).isNull() | F.get(parts, i).try_cast(t).isNotNull(), f"{n} is not {t}")
               for i, (n, t) in enumerate(fields)]
    parsed = df.select("*", *typed, _first_failure(checks).alias("_reason"))
    valid = parsed.where(F.col("_reason").isNull()).select(*[n for n, _ in fields])
    rejects = parsed.where(F.col("_reason").isNotNull()).select(*df.columns, F.col("_reason").alias("reason"))
    return valid, rejects
