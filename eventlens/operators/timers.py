"""Processing-time timers over a recorded log.

A timer registered at clock ``t`` for ``t + delay`` fires once per key and
time; over a finished log every pending timer fires at the end.  Timer
output is therefore a table derived from the rows:

* ``delayed_followups``: the rows themselves plus one follow-up per distinct
  ``(key, clock + delay)`` of the watched rows (a distinct, so partial
  aggregation absorbs hot keys);
* ``rising_alerts``: a timer armed by a rise and cancelled by a fall.  A fall
  resets all state, so runs between falls are independent groups; only the
  arming chain inside a run is sequential, and it runs per ``(key, run)``
  with :mod:`eventlens.operators.sequential`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import scan, sequential
from .patterns import _reverse_order


def delayed_followups(df: DataFrame, key: str, clock: str, watched: Column, delay_seconds: float,
                      row_cols: dict[str, Column]) -> DataFrame:
    """Echo every row as ``kind = 'row'`` and add one ``kind = 'timer'`` row per
    distinct ``(key, clock + delay)`` (millisecond precision) of watched rows.

    Returns ``kind, key, <row_cols>, at``; timer rows have null ``row_cols``.
    """
    d_ms = int(round(delay_seconds * 1000))
    rows = df.select(F.lit("row").alias("kind"), F.col(key), *[v.alias(k) for k, v in row_cols.items()],
                     F.col(clock).alias("at"))
    due = F.timestamp_millis(F.unix_millis(F.col(clock)) + d_ms)
    timers = df.where(F.coalesce(watched, F.lit(False))).select(F.col(key), due.alias("at")).distinct()
    timers = timers.select(F.lit("timer").alias("kind"), F.col(key),
                           *[F.lit(None).cast(df.select(v).schema[0].dataType).alias(k) for k, v in row_cols.items()],
                           "at")
    return rows.unionByName(timers)


def rising_alerts(df: DataFrame, key: str, order: list[str], clock: str, value: str, delay_seconds: float,
                  buckets: int | None = None) -> DataFrame:
    """Alert when a key's value keeps rising for ``delay`` of processing time.

    Per key in ``order``: a reading above the previous one arms a timer at
    ``clock + delay`` unless one is armed; a lower reading, or the key's first
    reading, disarms it; an equal reading changes nothing.  A timer due at or
    before a reading's clock fires before that reading; every armed timer
    fires at the end of input.  Returns ``key, alert_at``.
    """
    buckets = scan.resolve_buckets(df, buckets, order[0], [key])
    d_us = int(round(delay_seconds * 1e6))
    x = df.select(key, *order, F.col(clock).alias("_c"), F.col(value).alias("_v"))
    x = scan.running(x, [key], order, [scan.previous("_p", order, F.col("_v"))], buckets=buckets)
    # a run starts at the key's first reading and at every fall
    start = F.col("_p").isNull() | (F.col("_v") < F.col("_p.v.x"))
    x = x.withColumn("_start", start).withColumn("_prev_v", F.col("_p.v.x")).drop("_p")
    x = scan.running(x, [key], order, [scan.count("_run", F.when(F.col("_start"), 1))], buckets=buckets)
    # clock of the key's next reading: a timer due by then fires before it
    rev, rorder = _reverse_order(x, order)
    x = scan.running(rev, [key], rorder, [scan.previous("_n", rorder, F.unix_micros("_c"))], buckets=buckets) \
        .drop(*rorder).withColumn("_next_c", F.col("_n.v.x")).drop("_n")
    # the first reading of a run arms nothing, so only those after it are walked through
    x = x.where(~F.coalesce("_start", F.lit(False))).select(key, "_run", *order, F.unix_micros("_c").alias("_cu"), "_v", "_prev_v", "_next_c")

    def step(g, st, last):
        c, v, pv, nxt = g["_cu"], g["_v"], g["_prev_v"], g["_next_c"]
        if st is None:
            st = {"key": g[key][0] if len(c) else None, "armed": None, "next": None}
        out = []
        for i in range(len(c)):
            if st["armed"] is not None and st["armed"] <= c[i]:
                out.append((st["key"], int(st["armed"])))
                st["armed"] = None
            if v[i] > pv[i] and st["armed"] is None:
                st["armed"] = int(c[i]) + d_us
            st["next"] = nxt[i]
        if last and st["armed"] is not None:
            n = st["next"]
            if n is None or n != n or st["armed"] <= n:     # no next reading, or it comes after the timer
                out.append((st["key"], int(st["armed"])))
        return out, st

    kt = x.schema[key].dataType.simpleString()
    out = sequential.ordered_chunks(x, [key, "_run"], order, step, f"`{key}` {kt}, alert_us bigint")
    return out.select(key, F.timestamp_micros("alert_us").alias("alert_at"))
