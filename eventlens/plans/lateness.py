"""Watermark audits, lateness and ingestion-time jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import ingestion_time
from ..operators import lateness, windows
from ..sources.parsing import sensor_readings
from ..sources.tables import keyed_events, read_table
from .joins import SENSOR_READINGS_CTE

_ARRIVAL = ["clock", "seq"]


def _t_us():
    return F.col("time") * 1_000_000


def watermark_ascending(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Ascending-timestamp watermark per row (largest earlier time - 1 ms) and out-of-order flag."""
    ke = keyed_events(spark, base).select("seq", "time", "clock")
    out = lateness.max_prior(ke, _ARRIVAL, _t_us(), buckets=buckets)
    return out.select("seq", F.timestamp_millis(F.floor(F.col("max_prior_us") / 1000) - 1).alias("wm"),
                      F.coalesce(_t_us() < F.col("max_prior_us"), F.lit(False)).alias("out_of_order"))


ASCENDING_WATERMARK_SQL = """
WITH m AS (SELECT seq, time, max(time) OVER (ORDER BY clock, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mp
           FROM keyed_events)
SELECT seq, make_timestamptz(mp * 1000000 - 1000) AS wm, coalesce(time < mp, false) AS out_of_order FROM m
"""


def watermark_bounded(spark: SparkSession, base: str, delay_seconds: int = 3,
                      buckets: int | None = None) -> DataFrame:
    """Bounded-out-of-orderness watermark (largest earlier time - 3 s) and behind flag."""
    ke = keyed_events(spark, base).select("seq", "time", "clock")
    out = lateness.with_watermark(ke, _ARRIVAL, _t_us(), delay_seconds, buckets=buckets)
    return out.select("seq", F.timestamp_micros("wm_us").alias("wm"),
                      F.coalesce(_t_us() <= F.col("wm_us"), F.lit(False)).alias("behind"))


BOUNDED_WATERMARK_SQL = """
WITH m AS (SELECT seq, time, max(time) OVER (ORDER BY clock, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS w
           FROM keyed_events)
SELECT seq, to_timestamp(w) AS wm, coalesce(time <= w, false) AS behind FROM m
"""


def watermark_punctuated(spark: SparkSession, base: str, delay_seconds: int = 60,
                         buckets: int | None = None) -> DataFrame:
    """Punctuated watermark: only rows with a name advance it, to their time - 60 s."""
    ke = keyed_events(spark, base).select("seq", "name", "time", "clock")
    marker = F.col("name").isNotNull()
    out = lateness.with_watermark(ke, _ARRIVAL, _t_us(), delay_seconds, marker=marker, buckets=buckets)
    return out.select("seq", marker.alias("is_marker"), F.timestamp_micros("wm_us").alias("wm"),
                      F.coalesce(_t_us() <= F.col("wm_us"), F.lit(False)).alias("behind"))


PUNCTUATED_WATERMARK_SQL = """
WITH m AS (SELECT seq, name, time,
                  max(CASE WHEN name IS NOT NULL THEN time END)
                    OVER (ORDER BY clock, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60 AS w
           FROM keyed_events)
SELECT seq, name IS NOT NULL AS is_marker, to_timestamp(w) AS wm, coalesce(time <= w, false) AS behind FROM m
"""


# Watermark delays used by the stream jobs (seconds): sensors, windows, periodic assigners.
CANDIDATE_DELAYS = [1, 3, 60]


def lateness_audit(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """For candidate delays, how many rows would arrive behind the watermark."""
    ke = keyed_events(spark, base).select("seq", "time", "clock")
    return lateness.lateness_profile(ke, _ARRIVAL, _t_us(), CANDIDATE_DELAYS, buckets=buckets)


LATENESS_PROFILE_SQL = """
WITH m AS (SELECT time, max(time) OVER (ORDER BY clock, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mp
           FROM keyed_events), d(delay_seconds) AS (VALUES (1), (3), (60))
SELECT d.delay_seconds::BIGINT AS delay_seconds, count(*) AS n_rows,
       count(*) FILTER (WHERE time <= mp - d.delay_seconds) AS n_behind,
       coalesce(greatest(max(mp - time), 0), 0)::BIGINT AS max_lag_seconds
FROM m, d GROUP BY d.delay_seconds
"""


def allowed_lateness_windows(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """10 s event-time windows, 3 s delay, 5 s lateness: on-time, late revisions, too-late rows."""
    ke = keyed_events(spark, base)
    rank = [F.col("time"), F.col("clock"), F.col("seq")]
    return lateness.allowed_lateness(ke, ["id"], _ARRIVAL, _t_us(), 10, 3, 5, rank,
                                     ["seq", "name", "time"], buckets=buckets)


ALLOWED_LATENESS_SQL = """
WITH m AS (
  SELECT *, (max(time) OVER (ORDER BY clock, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3) * 1000 AS wm,
         (time // 10) * 10 AS ws, ((time // 10) * 10 + 10) * 1000 - 1 AS last FROM keyed_events
), l AS (
  SELECT *, CASE WHEN wm >= last + 5000 THEN 'too_late' WHEN wm >= last THEN 'late' ELSE 'on_time' END AS label FROM m
), acc AS (
  SELECT *, (arg_max({'s': seq}, (time, clock, seq)) OVER w).s AS r_seq, (arg_max({'n': name}, (time, clock, seq)) OVER w).n AS r_name,
         max(time) OVER w AS r_time
  FROM l WHERE label <> 'too_late'
  WINDOW w AS (PARTITION BY id, ws ORDER BY clock, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT 'on_time' AS label, id, to_timestamp(ws) AS window_start, NULL::BIGINT AS trigger_seq,
       arg_max({'s': seq}, (time, clock, seq)).s AS seq, arg_max({'n': name}, (time, clock, seq)).n AS name, max(time) AS time
FROM l WHERE label = 'on_time' GROUP BY id, ws
UNION ALL
SELECT 'late', id, to_timestamp(ws), seq, r_seq, r_name, r_time FROM acc WHERE label = 'late'
UNION ALL
SELECT 'too_late', id, to_timestamp(ws), seq, seq, name, time FROM l WHERE label = 'too_late'
"""


def window_latest_late_updates(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Per id and 10 s event-time window, the latest row on time and the latest after all late revisions."""
    rank = [F.col("time"), F.col("clock"), F.col("seq")]
    return lateness.late_revisions(keyed_events(spark, base), ["id"], _ARRIVAL, _t_us(), 10, 3, 5, rank, ["seq", "name", "time"], "seq",
                                   buckets=buckets)


LATEST_ROW_BEFORE_AND_AFTER_REVISIONS_SQL = """
WITH m AS (
  SELECT *, (max(time) OVER (ORDER BY clock, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3) * 1000 AS wm,
         time // 10 * 10 AS ws, (time // 10 * 10 + 10) * 1000 - 1 AS last FROM keyed_events
), l AS (SELECT *, coalesce(wm < last, true) AS punctual FROM m WHERE wm IS NULL OR wm < last + 5000)
SELECT id, to_timestamp(ws) AS window_start, count(*) FILTER (WHERE punctual) AS n_on_time, count(*) FILTER (WHERE NOT punctual) AS n_late,
       arg_max(seq, (time, clock, seq)) FILTER (WHERE punctual) AS on_time_seq, arg_max(seq, (time, clock, seq)) AS seq,
       arg_max({'n': name}, (time, clock, seq)).n AS name, max(time) AS time,
       arg_max(seq, (time, clock, seq)) IS DISTINCT FROM arg_max(seq, (time, clock, seq)) FILTER (WHERE punctual) AS changed
FROM l GROUP BY id, ws
"""


def write_allowed_lateness(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Run :func:`allowed_lateness_windows` and write it partitioned by label.

    The ``too_late`` partition is the side output of rows that came after the
    allowed lateness.
    """
    from ..sources.sinks import write_labelled
    out = allowed_lateness_windows(spark, base)
    write_labelled(out, out_dir, "label")
    return out


def ingestion_stamp(spark: SparkSession, base: str, replayable: bool = False) -> DataFrame:
    """Stamp every row with the time it entered the job (one stamp per input batch).

    With ``replayable`` the stamp is the landing time of the row's file, so a
    replay of the same files reuses it.
    """
    ke = keyed_events(spark, base)
    return ke.select("*", ingestion_time(replayable).alias("ingested_at"))


def sensor_window_min(spark: SparkSession, base: str, delay_seconds: int = 1,
                      buckets: int | None = None) -> DataFrame:
    """Per sensor, minimum temperature in 5 s event-time windows; rows behind a 1 s watermark drop."""
    readings, _ = sensor_readings(read_table(spark, base, "sensor_messages"))
    arrival = ["received_at", "partition_id", "message_offset"]
    t_us = F.unix_micros("event_time")
    wm = lateness.with_watermark(readings, arrival, t_us, delay_seconds, buckets=buckets)
    # dropped when window_end - 1 ms <= wm
    ws_us = t_us - F.pmod(t_us, F.lit(5_000_000))
    kept = wm.where(F.col("wm_us").isNull() | (F.floor((ws_us + 5_000_000) / 1000) - 1 > F.floor(F.col("wm_us") / 1000)))
    return windows.time_windows(kept, ["sensor_id"], "event_time", "5 seconds", aggs=[
        F.count(F.lit(1)).alias("n_rows"), F.min("temperature").alias("min_temperature")])


SENSOR_WINDOW_MIN_SQL = "WITH " + SENSOR_READINGS_CTE + """,
m AS (
  SELECT *, max(epoch_us(event_time)) OVER (ORDER BY received_at, partition_id, message_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000000 AS wm
  FROM sensor_readings
), k AS (
  SELECT *, (epoch_us(event_time) // 5000000) * 5000000 AS ws FROM m
)
SELECT sensor_id, make_timestamptz(ws) AS window_start, make_timestamptz(ws + 5000000) AS window_end,
       count(*) AS n_rows, min(temperature) AS min_temperature
FROM k WHERE wm IS NULL OR (ws + 5000000) // 1000 - 1 > wm // 1000
GROUP BY sensor_id, ws
"""
