"""Watermarks and late data, audited over a recorded log.

A stream engine's watermark is the largest event time seen so far minus an
allowed delay.  Over a recorded log the same value is a column: for each row,
the watermark in force just *before* it arrives, taken over all keys in one
arrival order.  That is a global running maximum, computed with the
skew-safe scan (ranges of the arrival order, a small carry table), never with
a single-partition window over raw rows at scale.

With ``wm`` in hand, lateness questions are plain filters and aggregates:
which rows a given delay would drop, which windows fire again, how much a log
would lose.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import scan


def max_prior(df: DataFrame, arrival: list[str], event_us: Column, marker: Column | None = None,
              name: str = "max_prior_us", buckets: int | None = None) -> DataFrame:
    """Largest event time (microseconds) among rows arriving strictly earlier.

    With ``marker``, only rows where it is true advance the value
    (punctuated watermarks).  Null for rows before the first contributor.
    """
    value = event_us if marker is None else F.when(marker, event_us)
    return scan.running(df, [], arrival, [scan.largest(name, value, inclusive=False)], buckets=buckets)


def with_watermark(df: DataFrame, arrival: list[str], event_us: Column, delay_seconds: float,
                   marker: Column | None = None, buckets: int | None = None) -> DataFrame:
    """Add ``wm_us`` (watermark before the row, microseconds; may be null) and
    ``max_prior_us``."""
    out = max_prior(df, arrival, event_us, marker, buckets=buckets)
    return out.withColumn("wm_us", F.col("max_prior_us") - F.lit(int(round(delay_seconds * 1e6))))


def lateness_profile(df: DataFrame, arrival: list[str], event_us: Column, delays_seconds: list[int],
                     buckets: int | None = None) -> DataFrame:
    """How many rows each candidate delay would put behind the watermark.

    One row per delay: ``delay_seconds, n_rows, n_behind, max_lag_seconds``.
    All delays are counted in a single aggregation pass and then unpivoted.
    """
    mp = max_prior(df, arrival, event_us, buckets=buckets).withColumn("_t", event_us)
    aggs = [F.count(F.lit(1)).alias("n_rows"),
            F.coalesce(F.greatest(F.max(F.col("max_prior_us") - F.col("_t")), F.lit(0)), F.lit(0))
            .alias("max_lag_us")]
    for d in delays_seconds:
        behind = F.col("_t") <= F.col("max_prior_us") - F.lit(int(d) * 1_000_000)
        aggs.append(F.count(F.when(behind, 1)).alias(f"b{d}"))
    one = mp.agg(*aggs)
    stack = ", ".join(f"{int(d)}L, b{d}" for d in delays_seconds)
    return one.selectExpr(f"stack({len(delays_seconds)}, {stack}) AS (delay_seconds, n_behind)",
                          "n_rows", "max_lag_us") \
        .select("delay_seconds", "n_rows", F.col("n_behind").cast("bigint").alias("n_behind"),
                F.floor(F.col("max_lag_us") / 1_000_000).cast("bigint").alias("max_lag_seconds"))


def label_lateness(df: DataFrame, arrival: list[str], event_us: Column, size_seconds: int, delay_seconds: float,
                   lateness_seconds: float, buckets: int | None = None) -> DataFrame:
    """Add ``window_start`` and ``_label`` (``on_time``, ``late`` or ``too_late``) as :func:`allowed_lateness` defines them."""
    size_us = size_seconds * 1_000_000
    wm = with_watermark(df, arrival, event_us, delay_seconds, buckets=buckets).withColumn("_t", event_us)
    ws_us = F.col("_t") - F.pmod(F.col("_t"), F.lit(size_us))
    last_ms = F.floor((ws_us + size_us) / 1000) - 1
    wm_ms = F.floor(F.col("wm_us") / 1000)
    late_ms = int(round(lateness_seconds * 1000))
    return wm.withColumn("window_start", F.timestamp_micros(ws_us)) \
        .withColumn("_label", F.when(wm_ms >= last_ms + late_ms, "too_late")
                    .when(wm_ms >= last_ms, "late").otherwise("on_time"))


def late_revisions(df: DataFrame, keys: list[str], arrival: list[str], event_us: Column, size_seconds: int, delay_seconds: float,
                   lateness_seconds: float, rank: list[Column], payload: list[str], row_id: str, buckets: int | None = None) -> DataFrame:
    """Per window, the on-time result beside the one that stands after all late rows.

    Returns ``keys, window_start, n_on_time, n_late, on_time_<row_id>``, the
    ``payload`` of the final latest row, and ``changed``.
    """
    rows = label_lateness(df, arrival, event_us, size_seconds, delay_seconds, lateness_seconds, buckets).where("_label != 'too_late'")
    on_time, best = F.col("_label") == "on_time", F.struct(*rank)
    found = rows.groupBy(*keys, "window_start").agg(
        F.count_if(on_time).alias("n_on_time"), F.count_if(~on_time).alias("n_late"),
        F.max_by(row_id, F.when(on_time, best)).alias(f"on_time_{row_id}"), F.max_by(F.struct(*payload), best).alias("_p"))
    return found.select(*keys, "window_start", "n_on_time", "n_late", f"on_time_{row_id}", *[F.col(f"_p.{c}").alias(c) for c in payload],
                        (~F.col(f"on_time_{row_id}").eqNullSafe(F.col(f"_p.{row_id}"))).alias("changed"))


def allowed_lateness(df: DataFrame, keys: list[str], arrival: list[str], event_us: Column,
                     size_seconds: int, delay_seconds: float, lateness_seconds: float,
                     rank: list[Column], payload: list[str], buckets: int | None = None) -> DataFrame:
    """Tumbling event-time windows with a watermark delay and allowed lateness.

    With ``last = window_end - 1 ms`` and ``wm`` the watermark before a row:

    * ``too_late`` when ``wm >= last + lateness``: the row only goes to the
      side output (emitted as itself);
    * ``late`` when ``last <= wm < last + lateness``: the window fires again
      with the latest of its accepted rows so far;
    * ``on_time`` otherwise; each window with on-time rows emits one result
      over them.

    ``rank`` orders rows for "latest" (ties must be broken by arrival).
    Returns ``label, keys, window_start, trigger_seq`` plus ``payload``
    columns of the emitted row; ``trigger_seq`` is the late or too-late row's
    ``seq``.
    """
    wkeys, pay, best = [*keys, "window_start"], F.struct(*payload), F.struct(*rank)
    start = F.timestamp_micros(event_us - F.pmod(event_us, F.lit(size_seconds * 1_000_000)))
    by_window = scan.resolve_buckets(df.withColumn("window_start", start), buckets, arrival[0], wkeys)
    rows = label_lateness(df, arrival, event_us, size_seconds, delay_seconds, lateness_seconds,
                          replace(by_window, keys=(), hot=None))
    # one pass for all labels: rows are shuffled once to their window, where the on-time ones are reduced to one
    accepted = F.when(F.col("_label") != "too_late", F.struct(best.alias("k"), pay.alias("v")))
    found = scan.running(rows, wkeys, arrival, [scan.largest("_r", accepted)], buckets=by_window)
    own = F.when(F.col("_label") != "on_time", F.monotonically_increasing_id())
    out = found.withColumn("_own", own).groupBy(*wkeys, "_label", "_own").agg(F.max_by(F.struct(
        F.when(F.col("_label") != "on_time", F.col("seq")).alias("trigger_seq"),
        F.when(F.col("_label") == "late", F.col("_r.v")).otherwise(pay).alias("p")), best).alias("_p"))
    return out.select(F.col("_label").alias("label"), *wkeys, "_p.trigger_seq", *[F.col(f"_p.p.{c}").alias(c) for c in payload])
