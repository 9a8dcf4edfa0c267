"""Early firing (triggers) and eviction, as tables of firings.

A trigger decides when a window emits a result before (or instead of) its
end.  Over a recorded log each operator returns one row per firing:
``(keys, window_start, <when it fired>, <aggregates>)``.

* count, periodic and purging triggers are expressed natively: row numbers
  from the skew-safe scan, or per-pane aggregates that are then accumulated
  over at most ``window / tick`` panes per window;
* delta and count-or-timeout triggers are genuinely sequential (each firing
  depends on the previous one), so they run as one pandas function per
  ``(key, window)`` group (:mod:`eventlens.operators.sequential`).  Windows
  bound the group, so no task holds more than one key's rows of one window.

Evictors drop rows from a window before it aggregates; each is a window
aggregate over ``(key, window)`` followed by a filter and a group-by on the
same partitioning, so Spark shuffles once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import lateness, scan, sequential


def every_n(df: DataFrame, keys: list[str], arrival: list[str], n: int, aggs: list[scan.Agg],
            buckets: int | None = None) -> DataFrame:
    """Cumulative result after every ``n``-th row of each key; a remainder never fires.

    Adds ``rows_so_far`` and the running ``aggs``; keeps the firing rows only.
    """
    run = scan.running(df, keys, arrival, [scan.count("rows_so_far"), *aggs], buckets=buckets)
    return run.where(F.col("rows_so_far") % n == 0)


def periodic(df: DataFrame, keys: list[str], ts_us: Column, window_seconds: int, tick_seconds: int,
             rank: list[Column], payload: dict[str, Column]) -> DataFrame:
    """Cumulative result at each tick of a window (continuous triggers).

    A window's ticks are the multiples of ``tick_seconds`` greater than its
    earliest time, up to and including its end.  At tick ``T`` the window
    covers its rows with time ``< T``: ``n_rows`` and the latest row by
    ``rank`` (``payload`` fields).

    Rows are first reduced to one row per pane (the tick interval they fall
    in), then each window's panes, at most ``window / tick`` of them, are
    accumulated with array functions; raw rows are never collected.
    Returns ``keys, window_start, window_end, tick, n_rows, <payload>``.
    """
    win_us, tick_us = window_seconds * 1_000_000, tick_seconds * 1_000_000
    rows = df.select(*keys, ts_us.alias("_t"), F.struct(*rank).alias("_rk"),
                     F.struct(*[v.alias(k) for k, v in payload.items()]).alias("_p"))
    rows = rows.withColumn("_ws", F.col("_t") - F.pmod(F.col("_t"), F.lit(win_us))) \
               .withColumn("_tick", F.col("_t") - F.pmod(F.col("_t"), F.lit(tick_us)) + tick_us)
    panes = rows.groupBy(*keys, "_ws", "_tick").agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.struct("_rk", "_p")).alias("_best"))
    wins = panes.groupBy(*keys, "_ws").agg(
        F.collect_list(F.struct("_tick", "_n", "_best")).alias("_panes"), F.min("_tick").alias("_first"))
    ticks = wins.select(*keys, "_ws", "_panes",
                        F.explode(F.sequence("_first", F.col("_ws") + win_us, F.lit(tick_us))).alias("_T"))
    covered = F.filter("_panes", lambda p: p["_tick"] <= F.col("_T"))
    out = ticks.select(*keys, "_ws", "_T",
                       F.aggregate(covered, F.lit(0).cast("bigint"), lambda acc, p: acc + p["_n"]).alias("n_rows"),
                       F.array_max(F.transform(covered, lambda p: p["_best"])).alias("_b"))
    return out.select(*keys, F.timestamp_micros("_ws").alias("window_start"),
                      F.timestamp_micros(F.col("_ws") + win_us).alias("window_end"),
                      F.timestamp_micros("_T").alias("tick"), "n_rows",
                      *[F.col(f"_b._p.{k}").alias(k) for k in payload])


def purging(df: DataFrame, keys: list[str], ts_us: Column, window_seconds: int, tick_seconds: int,
            aggs: list[Column]) -> DataFrame:
    """Fire-and-purge every tick: each firing covers only the rows of one pane.

    Returns ``keys, window_start, tick`` (the pane end) and ``aggs``; empty
    panes emit nothing.
    """
    win_us, tick_us = window_seconds * 1_000_000, tick_seconds * 1_000_000
    t = df.withColumn("_t", ts_us)
    out = t.groupBy(*keys, (F.col("_t") - F.pmod(F.col("_t"), F.lit(win_us))).alias("_ws"),
                    (F.col("_t") - F.pmod(F.col("_t"), F.lit(tick_us)) + tick_us).alias("_T")).agg(*aggs)
    return out.select(*keys, F.timestamp_micros("_ws").alias("window_start"),
                      F.timestamp_micros("_T").alias("tick"), *[c for c in out.columns
                                                               if c not in (*keys, "_ws", "_T")])


# ------------------------------------------------------------------ sequential triggers


def _types(df: DataFrame, cols: list[str]) -> list[str]:
    out = []
    for c in cols:
        t = df.schema[c].dataType
        ddl = "bigint" if isinstance(t, (T.TimestampType, T.TimestampNTZType)) else t.simpleString()
        out.append(f"`{c}` {ddl}")
    return out


def _restore_ts(out: DataFrame, src: DataFrame, cols: list[str]) -> DataFrame:
    """Turn microsecond columns back into timestamps where the source had them."""
    return out.select(*[F.timestamp_micros(c).alias(c)
                        if c in src.columns and isinstance(src.schema[c].dataType, (T.TimestampType, T.TimestampNTZType))
                        else F.col(c) for c in out.columns])


def delta_firings(df: DataFrame, keys: list[str], arrival: list[str], window_col: str,
                  value: str, threshold: float, payload: list[str], seq: str = "seq") -> DataFrame:
    """Delta trigger: the first row is the anchor; a later row whose ``value``
    exceeds the anchor's by more than ``threshold`` fires the window
    (cumulatively) and becomes the new anchor.  Nothing fires at the end.

    Returns ``keys, window_col, fire_seq, n_rows`` and the latest covered row
    (largest ``value``, ties to the later arrival) as ``payload`` columns.
    """
    group = [*keys, window_col]
    cols = list(dict.fromkeys([*group, *arrival, value, seq, *payload]))
    src = df.select(*cols)

    def step(g, st, last):
        v = g[value]
        out = []
        for i in range(len(v)):
            if st is None:             # the group's first row is the anchor
                st = {"key": tuple(g[k][i] for k in group), "anchor": v[i], "best": v[i],
                      "pay": tuple(g[c][i] for c in payload), "n": 1}
                continue
            st["n"] += 1
            if v[i] >= st["best"]:
                st["best"], st["pay"] = v[i], tuple(g[c][i] for c in payload)
            if v[i] - st["anchor"] > threshold:
                st["anchor"] = v[i]
                out.append((*st["key"], g[seq][i], st["n"], *st["pay"]))
        return out, st

    schema = ", ".join(_types(src, group) + ["fire_seq bigint", "n_rows bigint"] + _types(src, payload))
    out = sequential.ordered_chunks(src, group, arrival, step, schema)
    return _restore_ts(out, src, out.columns)


def count_or_timeout_firings(df: DataFrame, keys: list[str], arrival: list[str], window_col: str,
                             window_seconds: int, max_count: int, timeout_seconds: float,
                             clock: str, rank_value: str, payload: list[str]) -> DataFrame:
    """Fire and purge a pane at ``max_count`` rows, or ``timeout`` after its first row.

    Rows fill panes in arrival order.  A pane opened at clock ``c`` fires at
    its ``max_count``-th row (at that row's clock) or at ``c + timeout``; a
    due timer fires before a row with an equal or later clock.  A pane whose
    timer is not before the window end, and that never filled, is lost.
    Returns ``keys, window_col, fired_at, n_rows`` and the latest pane row
    (largest ``rank_value``, ties to the later arrival) as ``payload``.
    """
    group = [*keys, window_col]
    cols = list(dict.fromkeys([*group, *arrival, clock, rank_value, *payload]))
    src = df.select(*cols)
    timeout_us = int(round(timeout_seconds * 1_000_000))
    win_us = window_seconds * 1_000_000

    def step(g, st, last):
        c, v = g[clock], g[rank_value]
        out = []
        if st is None and len(c):
            st = {"key": tuple(g[k][0] for k in group), "end": int(g[window_col][0]) + win_us,
                  "start": None, "n": 0, "best": None, "pay": None}

        def emit(at):
            out.append((*st["key"], int(at), st["n"], *st["pay"]))
            st.update(start=None, n=0, best=None, pay=None)

        for i in range(len(c)):
            if st["start"] is not None and st["start"] + timeout_us <= c[i]:
                emit(st["start"] + timeout_us)          # a due timer fires before the row
            if st["start"] is None:
                st["start"] = c[i]
            st["n"] += 1
            if st["best"] is None or v[i] >= st["best"]:
                st["best"], st["pay"] = v[i], tuple(g[p][i] for p in payload)
            if st["n"] == max_count:
                emit(c[i])
        if last and st is not None and st["start"] is not None and st["start"] + timeout_us < st["end"]:
            emit(st["start"] + timeout_us)
        return out, st

    schema = ", ".join(_types(src, group) + ["fired_at bigint", "n_rows bigint"] + _types(src, payload))
    out = sequential.ordered_chunks(src, group, arrival, step, schema)
    out = _restore_ts(out, src, out.columns).withColumn("fired_at", F.timestamp_micros("fired_at"))
    return out.select(*keys, window_col, "fired_at", "n_rows", *payload)


# ------------------------------------------------------------------ evictors


def _keyed_window(keys: list[str], window_col: str) -> Window:
    return Window.partitionBy(*keys, window_col)


def evict_keep_last(df: DataFrame, keys: list[str], window_col: str, arrival: list[str], n: int) -> DataFrame:
    """Count evictor: keep only the last ``n`` rows of each window in arrival order."""
    w = _keyed_window(keys, window_col).orderBy(*[F.col(c).desc() for c in arrival])
    return df.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= n).drop("_rk")


def evict_older_than(df: DataFrame, keys: list[str], window_col: str, time_col: str, keep: float) -> DataFrame:
    """Time evictor: keep rows with ``time > max(time) - keep`` within the window."""
    mx = F.max(time_col).over(_keyed_window(keys, window_col))
    return df.withColumn("_mx", mx).where(F.col(time_col) > F.col("_mx") - F.lit(keep)).drop("_mx")


def evict_delta(df: DataFrame, keys: list[str], window_col: str, arrival: list[str], value: str,
                threshold: float) -> DataFrame:
    """Delta evictor: drop rows whose ``value`` trails the last-arrived row's by ``threshold`` or more."""
    last = F.max_by(value, F.struct(*arrival)).over(_keyed_window(keys, window_col))
    return df.withColumn("_last", last).where(F.col("_last") - F.col(value) < F.lit(threshold)).drop("_last")


def closed_windows(df: DataFrame, keys: list[str], ts: str, size: str, aggs: list[Column],
                   delay_seconds: float | None = None, as_of=None) -> DataFrame:
    """Windows a default trigger has fired by the end of the log.

    Event time (``delay_seconds`` given): a window fires once the watermark
    (largest ``ts`` minus the delay) reaches its last instant, ``end - 1 ms``.
    Processing time (``as_of`` given): a window fires once the clock passes
    its end.  Returns ``keys, window_start, window_end`` and ``aggs`` for the
    windows that fired.
    """
    out = df.groupBy(*keys, F.window(ts, size).alias("_w")).agg(*aggs)
    out = out.select(*keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                     *[c for c in out.columns if c not in (*keys, "_w")])
    if delay_seconds is not None:
        # the final watermark is one number: an aggregate read back to the driver
        top = df.agg(F.unix_micros(F.max(ts)).alias("_m")).first()["_m"]
        if top is None:
            return out.where(F.lit(False))
        wm = top - int(round(delay_seconds * 1e6))
        return out.where(F.unix_micros("window_end") - 1000 <= F.lit(wm))
    if as_of is not None:
        return out.where(F.col("window_end") <= F.lit(as_of).cast("timestamp"))
    return out


def windows_closed_by_rows(df: DataFrame, keys: list[str], arrival: list[str], event_us: Column, size_seconds: int,
                           clock: str, rank: list[Column], payload: list[str], buckets: int | None = None) -> DataFrame:
    """Tumbling event-time windows, each fired once by the first row of any key at or after its end.

    Rows that arrive after their window has fired are dropped; windows that
    no row closes give nothing.  Only rows that set a new highest time can
    close a window, so the closing row of every window end is looked up among
    those, by one scan over record times and window ends together.

    Returns ``keys, window_start, window_end, n_rows``, the ``payload`` of the
    row ranked highest, and ``fired_at``, the closing row's ``clock``.
    """
    size_us = size_seconds * 1_000_000
    buckets = scan.resolve_buckets(df, buckets, arrival[0])
    rows = lateness.max_prior(df.withColumn("_t", event_us), arrival, F.col("_t"), name="_top", buckets=buckets) \
        .withColumn("_end", F.col("_t") - F.pmod(F.col("_t"), F.lit(size_us)) + size_us)
    kept = rows.where(F.col("_top").isNull() | (F.col("_top") < F.col("_end"))).groupBy(*keys, "_end") \
        .agg(F.count("*").alias("n_rows"), F.max_by(F.struct(*payload), F.struct(*rank)).alias("_latest"))
    records = rows.where(F.col("_top").isNull() | (F.col("_t") > F.col("_top"))).select(
        (-F.col("_t")).alias("_late_first"), F.lit(0).alias("_kind"), F.col(clock).alias("_clock"))
    ends = kept.select((-F.col("_end")).alias("_late_first"), F.lit(1).alias("_kind"), F.lit(None).cast("timestamp").alias("_clock")).distinct()
    fired = scan.running(records.unionByName(ends), [], ["_late_first", "_kind"], [scan.smallest("fired_at", F.col("_clock"))]) \
        .where("_kind = 1 AND fired_at IS NOT NULL").select((-F.col("_late_first")).alias("_end"), "fired_at")
    return kept.join(fired, "_end").select(*keys, F.timestamp_micros(F.col("_end") - size_us).alias("window_start"),
                                           F.timestamp_micros("_end").alias("window_end"), "n_rows",
                                           *[F.col(f"_latest.{c}").alias(c) for c in payload], "fired_at")
