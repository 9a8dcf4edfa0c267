"""Window assigners: time, session and count windows.

Time windows are ``[start, end)`` and aligned to the epoch; empty windows emit
nothing.  They are plain ``groupBy(keys, window(...))`` aggregations, so Spark
does partial aggregation before the shuffle and a hot key costs one partial
row per map task and window.

Count windows depend on arrival order, so they first number each key's rows
with the skew-safe scan in :mod:`eventlens.operators.scan` and then group on
the number, again an ordinary aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DayTimeIntervalType, StringType

from . import scan


def time_windows(df: DataFrame, keys: list[str], ts: str | Column, size: str,
                 slide: str | None = None, aggs: list[Column] = ()) -> DataFrame:
    """Tumbling (``slide`` None) or sliding windows on ``ts`` per key.

    Returns ``keys, window_start, window_end`` followed by ``aggs``.
    """
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    out = df.groupBy(*keys, w.alias("window")).agg(*aggs)
    return out.select(*keys, F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"),
                      *[c for c in out.columns if c not in keys and c != "window"])


def sessions(df: DataFrame, keys: list[str], ts: str | Column, gap: str | Column,
             aggs: list[Column] = (), buckets: int | None = None) -> DataFrame:
    """Session windows: each row covers ``[ts, ts + gap)``; covers that overlap
    or touch merge.  ``gap`` may be a column, giving a gap per row; a session
    then ends at the largest ``ts + gap`` among its rows.

    Small inputs use Spark's ``session_window``.  Large inputs, where one key
    may hold a large share of the rows, use two skew-safe scans instead: a
    row starts a session when its time is after the largest ``ts + gap`` of
    the key's earlier rows, and the running count of starts numbers the
    sessions, which are then ordinary groups.

    Returns ``keys, session_start, session_end`` followed by ``aggs``.
    """
    n = scan.resolve_buckets(df, buckets)
    if not isinstance(gap, str):
        gap = _calendar_interval(df, gap)
    if n <= 1:
        out = df.groupBy(*keys, F.session_window(ts, gap).alias("session")).agg(*aggs)
        return out.select(*keys, F.col("session.start").alias("session_start"),
                          F.col("session.end").alias("session_end"),
                          *[c for c in out.columns if c not in keys and c != "session"])
    ts_col = F.col(ts) if isinstance(ts, str) else ts
    x = df.withColumn("_st", F.unix_micros(ts_col.cast("timestamp"))) \
        .withColumn("_end", F.unix_micros(ts_col.cast("timestamp") + _as_interval(gap)))
    # one row per key and distinct start time: a unique scan order, pre-aggregated
    times = x.groupBy(*keys, "_st").agg(F.max("_end").alias("_e1"))
    ranges = scan.plan_ranges(times, "_st", n, keys)
    times = scan.running(times, keys, ["_st"], [scan.largest("_prev_end", F.col("_e1"), inclusive=False)],
                         buckets=ranges)
    times = times.withColumn("_start", F.col("_prev_end").isNull() | (F.col("_st") > F.col("_prev_end")))
    times = scan.running(times, keys, ["_st"], [scan.count("_sid", F.when(F.col("_start"), 1))], buckets=ranges)
    ids = times.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_st").alias("_t2"), "_sid")
    cond = [x[k].eqNullSafe(ids[f"_k{i}"]) for i, k in enumerate(keys)] + [x["_st"] == ids["_t2"]]
    y = x.join(ids, cond, "inner")
    out = y.groupBy(*[x[k] for k in keys], "_sid").agg(F.min("_st").alias("_s"), F.max("_end").alias("_e"), *aggs)
    return out.select(*keys, F.timestamp_micros("_s").alias("session_start"),
                      F.timestamp_micros("_e").alias("session_end"),
                      *[c for c in out.columns if c not in (*keys, "_sid", "_s", "_e")])


def _calendar_interval(df: DataFrame, gap: Column) -> Column:
    """A gap column of interval text or of day-time intervals as the interval type that session windows take."""
    kind = df.select(gap.alias("gap")).schema["gap"].dataType
    if isinstance(kind, StringType):
        return gap.cast("interval")
    if isinstance(kind, DayTimeIntervalType):
        seconds = F.unix_micros(F.timestamp_micros(F.lit(0).cast("long")) + gap) / 1_000_000
        return F.make_interval(secs=seconds.cast("decimal(18,6)"))
    return gap


def _as_interval(gap: str | Column) -> Column:
    """A gap given as interval text (``"5 seconds"``) or as an interval column."""
    return F.expr(f"INTERVAL {gap}") if isinstance(gap, str) else gap


def count_tumbling(df: DataFrame, keys: list[str], order: list[str], size: int,
                   aggs: list[Column], buckets: int | None = None) -> DataFrame:
    """Groups of ``size`` consecutive rows per key; an incomplete tail never fires.

    Returns ``keys, group_no`` (1-based) followed by ``aggs``; the aggregates
    may use the column ``_rn`` (row number within the key).
    """
    numbered = scan.row_number(df, keys, order, "_rn", buckets=buckets)
    grouped = numbered.withColumn("group_no", F.floor((F.col("_rn") - 1) / size) + 1)
    out = grouped.groupBy(*keys, "group_no").agg(F.count(F.lit(1)).alias("_n"), *aggs)
    return out.where(F.col("_n") == size).drop("_n")


def count_sliding(df: DataFrame, keys: list[str], order: list[str], size: int, slide: int,
                  aggs: list[Column], buckets: int | None = None) -> DataFrame:
    """At every ``slide``-th row of a key, aggregate up to the last ``size`` rows.

    Each row is copied to the (at most ``ceil(size / slide)``) firings it
    belongs to and the firings are ordinary groups, so no per-key window is
    needed after numbering.  Returns ``keys, row_no`` (the firing row's
    number) followed by ``aggs``; aggregates may use ``_rn``.
    """
    numbered = scan.row_number(df, keys, order, "_rn", buckets=buckets)
    # firings f are multiples of slide with rn <= f <= rn + size - 1
    first = F.ceil(F.col("_rn") / slide) * slide
    last = F.floor((F.col("_rn") + size - 1) / slide) * slide
    # with a slide longer than the size some rows belong to no firing
    fired = numbered.where(first <= last).withColumn("row_no", F.explode(F.sequence(first, last, F.lit(slide).cast("bigint"))))
    out = fired.groupBy(*keys, "row_no").agg(F.max("_rn").alias("_top"), *aggs)
    # the firing row itself must exist (a trailing partial slide never fires)
    return out.where(F.col("_top") == F.col("row_no")).drop("_top")
