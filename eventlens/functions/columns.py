"""Column helpers shared by the operators.

All of these build JVM-side expressions (no Python per row):

* string work: lower-casing, single-space splitting, trimming, text order;
* numeric work: lenient whole-number and decimal parsing;
* time work: epoch seconds to timestamps, ``yyyy-MM-dd HH:mm:ss`` parsing,
  epoch-aligned window starts;
* row selection: "latest row" and "first row" of a group as structs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout used by the event sources for date-time fields.
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
WHOLE_NUMBER_PATTERN = r"^[+-]?\d+$"
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- strings

def split_on_space(text: str | Column) -> Column:
    """Split on the single space character only; empty tokens are kept."""
    return F.split(col(text), " ", -1)


def tokens_on_space(text: str | Column) -> Column:
    """Split on single spaces and drop empty tokens, keeping token order."""
    return F.filter(split_on_space(text), lambda t: t != "")


def text_after(c: str | Column, bound: str) -> Column:
    """``c > bound`` in plain code-point order (string comparison)."""
    return col(c) > F.lit(bound)


# ---------------------------------------------------------------- numbers

def parse_whole_number(text: str | Column) -> Column:
    """Trimmed text that is a whole number, as bigint; otherwise null."""
    t = F.trim(col(text))
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast("bigint"))


def parse_decimal(text: str | Column) -> Column:
    """Trimmed text that is a decimal number, as double; otherwise null."""
    t = F.trim(col(text))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


# ---------------------------------------------------------------- time

def seconds_to_ts(c: str | Column) -> Column:
    """Epoch seconds (bigint) to a timestamp."""
    return F.timestamp_seconds(col(c))


def parse_datetime(text: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a timestamp in the session zone (UTC).

    Text in any other layout gives null instead of failing the job.
    """
    t = col(text)
    return F.when(t.rlike(DATETIME_PATTERN), F.try_to_timestamp(t, F.lit(DATETIME_FORMAT)))


def floor_ts(ts: str | Column, seconds: int) -> Column:
    """Start of the epoch-aligned span of ``seconds`` that holds ``ts``."""
    us = F.unix_micros(col(ts))
    step = seconds * 1_000_000
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def add_seconds(ts: str | Column, seconds: float) -> Column:
    return F.timestamp_micros(F.unix_micros(col(ts)) + F.lit(int(round(seconds * 1_000_000))))


def truncate_to_millis(ts: str | Column) -> Column:
    return F.timestamp_millis(F.unix_millis(col(ts)))


# ---------------------------------------------------------------- rows

def latest(values: dict[str, str | Column], by: list[str | Column]) -> Column:
    """Struct of ``values`` from the row greatest by ``by`` (aggregate)."""
    return F.max_by(F.struct(*[col(v).alias(k) for k, v in values.items()]),
                    F.struct(*[col(b) for b in by]))


def earliest(values: dict[str, str | Column], by: list[str | Column]) -> Column:
    """Struct of ``values`` from the row smallest by ``by`` (aggregate)."""
    return F.min_by(F.struct(*[col(v).alias(k) for k, v in values.items()]),
                    F.struct(*[col(b) for b in by]))


def ordered_values(value: str | Column, by: list[str | Column]) -> Column:
    """Array of ``value`` over a group, sorted by ``by`` (aggregate)."""
    s = F.sort_array(F.collect_list(F.struct(*[col(b) for b in by], col(value).alias("_v"))))
    return F.transform(s, lambda x: x["_v"])


def format_time(ts: str | Column, pattern: str = "HH:mm:ss") -> Column:
    """Timestamp as text in the session zone (default ``HH:mm:ss``)."""
    return F.date_format(col(ts), pattern)


def ingestion_time(replayable: bool = False) -> Column:
    """When a row entered the job: the job's clock (one value per query), or,
    with ``replayable``, the landing time of the row's file, which a replay of
    the same files reproduces."""
    if replayable:
        return F.col("_metadata.file_modification_time")
    return F.current_timestamp()
