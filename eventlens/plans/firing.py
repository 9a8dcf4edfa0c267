"""Trigger and evictor jobs over keyed_events (clock is processing time)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import floor_ts, latest
from ..operators import firing, scan
from ..sources.tables import keyed_events

_ARRIVAL = ["clock", "seq"]


def _rank():
    # "latest": largest time, then last to arrive
    return [F.col("time"), F.col("clock"), F.col("seq")]


def fire_every_n(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Per id and 20 s clock window: running minimum time after every second row."""
    ke = keyed_events(spark, base).withColumn("window_start", floor_ts("clock", 20))
    out = firing.every_n(ke, ["id", "window_start"], _ARRIVAL, 2,
                         [scan.smallest("min_time", F.col("time"))], buckets=buckets)
    return out.select("id", "window_start", (F.col("window_start") + F.expr("INTERVAL 20 SECONDS")).alias("window_end"),
                      "rows_so_far", "min_time")


MIN_TIME_EVERY_SECOND_ROW_SQL = """
WITH n AS (
  SELECT id, to_timestamp((epoch_us(clock) // 20000000) * 20) AS window_start,
         row_number() OVER w AS rows_so_far, min(time) OVER w AS min_time
  FROM keyed_events
  WINDOW w AS (PARTITION BY id, epoch_us(clock) // 20000000 ORDER BY clock, seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT id, window_start, window_start + INTERVAL 20 SECOND AS window_end, rows_so_far, min_time
FROM n WHERE rows_so_far % 2 = 0
"""


def _payload():
    return {"seq": F.col("seq"), "name": F.col("name"), "time": F.col("time")}


def fire_periodic_event(spark: SparkSession, base: str) -> DataFrame:
    """Per id and 10 min event-time window: cumulative latest row at every 10 s tick."""
    ke = keyed_events(spark, base)
    return firing.periodic(ke, ["id"], F.col("time") * 1_000_000, 600, 10, _rank(), _payload())


def _periodic_sql(t_us: str, with_end: bool) -> str:
    end = "make_timestamptz(k.ws + 600000000) AS window_end, " if with_end else ""
    return f"""
WITH r AS (SELECT *, {t_us} AS t, ({t_us}) - (({t_us}) % 600000000) AS ws FROM keyed_events),
w AS (SELECT id, ws, (min(t) // 10000000) * 10000000 + 10000000 AS first_tick FROM r GROUP BY id, ws),
k AS (SELECT id, ws, unnest(range(first_tick, ws + 600000001, 10000000)) AS tick FROM w)
SELECT k.id, make_timestamptz(k.ws) AS window_start, {end}make_timestamptz(k.tick) AS tick,
       count(*) AS n_rows, arg_max({{'s': r.seq}}, (r.time, r.clock, r.seq)).s AS seq,
       arg_max({{'n': r.name}}, (r.time, r.clock, r.seq)).n AS name, max(r.time) AS time
FROM k JOIN r ON r.id = k.id AND r.ws = k.ws AND r.t < k.tick
GROUP BY k.id, k.ws, k.tick
"""


PERIODIC_EVENT_FIRINGS_SQL = _periodic_sql("time * 1000000", True)


def fire_periodic_clock(spark: SparkSession, base: str) -> DataFrame:
    """Per id and 10 min clock window: cumulative latest row every 10 s of clock."""
    ke = keyed_events(spark, base)
    return firing.periodic(ke, ["id"], F.unix_micros("clock"), 600, 10, _rank(), _payload()).drop("window_end")


PERIODIC_CLOCK_FIRINGS_SQL = _periodic_sql("epoch_us(clock)", False)


def fire_and_purge(spark: SparkSession, base: str) -> DataFrame:
    """Per id and 10 min clock window: every 10 s, minimum time of rows since the last firing."""
    ke = keyed_events(spark, base)
    return firing.purging(ke, ["id"], F.unix_micros("clock"), 600, 10,
                          [F.count(F.lit(1)).alias("n_rows"), F.min("time").alias("min_time")])


PURGED_PANE_MIN_TIME_SQL = """
SELECT id, to_timestamp((epoch_us(clock) // 600000000) * 600) AS window_start,
       to_timestamp((epoch_us(clock) // 10000000) * 10 + 10) AS tick, count(*) AS n_rows, min(time) AS min_time
FROM keyed_events GROUP BY ALL
"""


def fire_on_delta(spark: SparkSession, base: str) -> DataFrame:
    """Per id and 10 min event-time window: fire when time exceeds the last anchor by more than 10 s."""
    ke = keyed_events(spark, base).withColumn("window_start", floor_ts(F.timestamp_seconds("time"), 600))
    return firing.delta_firings(ke, ["id"], _ARRIVAL, "window_start", "time", 10, ["seq", "name", "time"]) \
        .select("id", "window_start", "fire_seq", "n_rows", "seq", "name", "time")


def fire_count_or_timeout(spark: SparkSession, base: str) -> DataFrame:
    """Per id and 10 min clock window: fire and purge at 5 rows or 5 s after a pane's first row."""
    ke = keyed_events(spark, base).withColumn("window_start", floor_ts("clock", 600))
    return firing.count_or_timeout_firings(ke, ["id"], _ARRIVAL, "window_start", 600, 5, 5.0, "clock",
                                           "time", ["seq", "time"])


def evict_count(spark: SparkSession, base: str) -> DataFrame:
    """Per id and 10 s clock window: keep the last ten arrivals, report the latest of them."""
    ke = keyed_events(spark, base).withColumn("window_start", floor_ts("clock", 10))
    kept = firing.evict_keep_last(ke, ["id"], "window_start", _ARRIVAL, 10)
    out = kept.groupBy("id", "window_start").agg(
        F.count(F.lit(1)).alias("n_kept"), latest({"seq": "seq", "name": "name", "time": "time"}, _rank()).alias("_l"))
    return out.select("id", "window_start", "n_kept", "_l.seq", "_l.name", "_l.time")


EVICT_KEEP_LAST_TEN_SQL = """
WITH r AS (
  SELECT *, to_timestamp((epoch_us(clock) // 10000000) * 10) AS window_start,
         row_number() OVER (PARTITION BY id, epoch_us(clock) // 10000000 ORDER BY clock DESC, seq DESC) AS rk
  FROM keyed_events
)
SELECT id, window_start, count(*) AS n_kept, arg_max({'s': seq}, (time, clock, seq)).s AS seq,
       arg_max({'n': name}, (time, clock, seq)).n AS name, max(time) AS time
FROM r WHERE rk <= 10 GROUP BY id, window_start
"""


def evict_time(spark: SparkSession, base: str) -> DataFrame:
    """Per id and 10 s clock window: keep rows within 3 s of the window's largest time."""
    ke = keyed_events(spark, base).withColumn("window_start", floor_ts("clock", 10))
    kept = firing.evict_older_than(ke, ["id"], "window_start", "time", 3)
    out = kept.groupBy("id", "window_start").agg(
        F.count(F.lit(1)).alias("n_kept"), F.min("time").alias("min_kept_time"),
        latest({"seq": "seq", "time": "time"}, _rank()).alias("_l"))
    return out.select("id", "window_start", "n_kept", "min_kept_time", "_l.seq", "_l.time")


EVICT_OLDER_THAN_3S_SQL = """
WITH r AS (
  SELECT *, to_timestamp((epoch_us(clock) // 10000000) * 10) AS window_start,
         max(time) OVER (PARTITION BY id, epoch_us(clock) // 10000000) AS mx
  FROM keyed_events
)
SELECT id, window_start, count(*) AS n_kept, min(time) AS min_kept_time,
       arg_max({'s': seq}, (time, clock, seq)).s AS seq, max(time) AS time
FROM r WHERE time > mx - 3 GROUP BY id, window_start
"""


def evict_delta(spark: SparkSession, base: str) -> DataFrame:
    """Per id and 10 s clock window: drop rows trailing the last arrival's time by 10 s or more."""
    ke = keyed_events(spark, base).withColumn("window_start", floor_ts("clock", 10))
    kept = firing.evict_delta(ke, ["id"], "window_start", _ARRIVAL, "time", 10)
    out = kept.groupBy("id", "window_start").agg(
        F.count(F.lit(1)).alias("n_kept"), latest({"seq": "seq", "time": "time"}, _rank()).alias("_l"))
    return out.select("id", "window_start", "n_kept", "_l.seq", "_l.time")


EVICT_TRAILING_LAST_SQL = """
WITH r AS (
  SELECT *, to_timestamp((epoch_us(clock) // 10000000) * 10) AS window_start,
         arg_max(time, (clock, seq)) OVER (PARTITION BY id, epoch_us(clock) // 10000000) AS last_time
  FROM keyed_events
)
SELECT id, window_start, count(*) AS n_kept, arg_max({'s': seq}, (time, clock, seq)).s AS seq, max(time) AS time
FROM r WHERE last_time - time < 10 GROUP BY id, window_start
"""


def fire_on_watermark(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Per id and 6 s event-time window: the latest row, once a row of any id passes the window's end."""
    return firing.windows_closed_by_rows(keyed_events(spark, base), ["id"], _ARRIVAL, F.col("time") * 1_000_000, 6, "clock", _rank(),
                                         ["seq", "name", "time"], buckets=buckets)


LATEST_ROW_PER_CLOSED_6S_WINDOW_SQL = """
WITH r AS (
  SELECT *, time // 6 * 6 + 6 AS e, max(time) OVER (ORDER BY clock, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top
  FROM keyed_events
), k AS (
  SELECT id, e, count(*) AS n_rows, arg_max({'seq': seq, 'name': name, 'time': time}, (time, clock, seq)) AS l
  FROM r WHERE top IS NULL OR top < e GROUP BY id, e
), h AS (SELECT time, clock FROM r WHERE top IS NULL OR time > top)
SELECT id, to_timestamp(e - 6) AS window_start, to_timestamp(e) AS window_end, n_rows, l.seq AS seq, l.name AS name, l.time AS time,
       h.clock AS fired_at
FROM k ASOF JOIN h ON k.e <= h.time
"""
