"""Keyed-state jobs: one output row per input row, in arrival order per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import state
from ..sources.tables import keyed_events, member_records

_ARRIVAL = ["clock", "seq"]


def _row():
    return F.struct(F.col("seq"), F.col("name"), F.col("time"))


def state_latest_value(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Per id, the held row after each row: largest time; the earlier arrival wins ties."""
    ke = keyed_events(spark, base)
    rank = [F.col("time"), -F.unix_micros("clock"), -F.col("seq")]
    out = state.held_value(ke, ["id"], _ARRIVAL, rank, _row(), "h", buckets=buckets)
    return out.select("seq", "id", F.col("h.seq").alias("held_seq"), F.col("h.name").alias("held_name"),
                      F.col("h.time").alias("held_time"))


HELD_ROW_EARLIER_WINS_SQL = """
SELECT seq, id,
  (arg_max({'s': seq}, (time, -epoch_us(clock), -seq)) OVER w).s AS held_seq,
  (arg_max({'n': name}, (time, -epoch_us(clock), -seq)) OVER w).n AS held_name,
  max(time) OVER w AS held_time
FROM keyed_events
WINDOW w AS (PARTITION BY id ORDER BY clock, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def state_running_reduce(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Per id, the latest row so far after each row; the later arrival wins ties."""
    ke = keyed_events(spark, base)
    rank = [F.col("time"), F.col("clock"), F.col("seq")]
    out = state.held_value(ke, ["id"], _ARRIVAL, rank, _row(), "h", buckets=buckets)
    return out.select("seq", "id", F.col("h.seq").alias("latest_seq"), F.col("h.name").alias("latest_name"),
                      F.col("h.time").alias("latest_time"))


HELD_ROW_LATER_WINS_SQL = """
SELECT seq, id,
  (arg_max({'s': seq}, (time, clock, seq)) OVER w).s AS latest_seq,
  (arg_max({'n': name}, (time, clock, seq)) OVER w).n AS latest_name,
  max(time) OVER w AS latest_time
FROM keyed_events
WINDOW w AS (PARTITION BY id ORDER BY clock, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def state_last_two(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Per id, the last two rows (seq) including the current one, oldest first."""
    ke = keyed_events(spark, base)
    out = state.last_n(ke, ["id"], _ARRIVAL, F.col("seq"), 2, "last_two", buckets=buckets)
    return out.select("seq", "id", "last_two")


LAST_TWO_PER_ID_SQL = """
SELECT seq, id,
  CASE WHEN lag(seq) OVER w IS NULL THEN [seq] ELSE [lag(seq) OVER w, seq] END AS last_two
FROM keyed_events WINDOW w AS (PARTITION BY id ORDER BY clock, seq)
"""


def state_map_last_two(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Per id, a map from name to that name's last two rows; report the current name's entry."""
    ke = keyed_events(spark, base).where(F.col("name").isNotNull())
    out = state.last_n(ke, ["id", "name"], _ARRIVAL, F.col("seq"), 2, "last_two", buckets=buckets)
    return out.select("seq", "id", "name", "last_two")


LAST_TWO_PER_ID_AND_NAME_SQL = """
SELECT seq, id, name,
  CASE WHEN lag(seq) OVER w IS NULL THEN [seq] ELSE [lag(seq) OVER w, seq] END AS last_two
FROM keyed_events WHERE name IS NOT NULL WINDOW w AS (PARTITION BY id, name ORDER BY clock, seq)
"""


def state_running_avg(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Per feed, running row count and mean of non-null ages after each record."""
    mr = member_records(spark, base)
    out = state.running_mean(mr, ["feed"], _ARRIVAL, F.col("age"), buckets=buckets)
    return out.select("seq", "feed", "n_rows", F.col("avg").alias("avg_age"))


RUNNING_MEAN_AGE_PER_FEED_SQL = """
SELECT seq, feed, count(*) OVER w AS n_rows, avg(age) OVER w AS avg_age
FROM member_records
WINDOW w AS (PARTITION BY feed ORDER BY clock, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def state_ttl_history(spark: SparkSession, base: str, ttl_seconds: float = 10.0,
                      buckets: int | None = None) -> DataFrame:
    """Per id, a history with a 10 s idle time-to-live: its size and oldest entry per row."""
    ke = keyed_events(spark, base)
    out = state.ttl_history(ke, ["id"], _ARRIVAL, "clock", ttl_seconds, F.col("seq"), buckets=buckets)
    return out.select("seq", "id", "history_size", F.col("history_first").alias("history_first_seq"))


TTL_HISTORY_PER_ID_SQL = """
WITH p AS (
  SELECT *, lag(clock) OVER (PARTITION BY id ORDER BY clock, seq) AS prev FROM keyed_events
), r AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(clock) - epoch_us(prev) >= 10000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY id ORDER BY clock, seq) AS run FROM p
)
SELECT seq, id, row_number() OVER (PARTITION BY id, run ORDER BY clock, seq) AS history_size,
       first(seq) OVER (PARTITION BY id, run ORDER BY clock, seq) AS history_first_seq
FROM r
"""
