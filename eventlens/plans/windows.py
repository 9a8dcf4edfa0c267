"""Window jobs over the keyed event tables.

Each function takes ``(spark, base)`` where ``base`` is the folder holding the
Parquet tables, and returns a lazy DataFrame.  The SQL constants beside them
state the same results in plain SQL over the tables and serve as references
in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import latest, ordered_values, seconds_to_ts
from ..operators import scan
from ..operators.windows import count_sliding, count_tumbling, sessions, time_windows
from ..sources.tables import keyed_events, member_records, read_table

# "Latest row" of keyed_events: largest time, then last to arrive.
_LATEST_BY = ["time", "clock", "seq"]
_ROW = {"seq": "seq", "name": "name", "time": "time"}


def _with_latest(df: DataFrame) -> DataFrame:
    return df.select(*[c for c in df.columns if c != "_l"],
                     F.col("_l.seq").alias("seq"), F.col("_l.name").alias("name"),
                     F.col("_l.time").alias("time"))


def tumbling_event_latest(spark: SparkSession, base: str) -> DataFrame:
    """Per id and 6 s event-time window: row count and latest row."""
    ke = keyed_events(spark, base)
    out = time_windows(ke, ["id"], seconds_to_ts("time"), "6 seconds",
                       aggs=[F.count(F.lit(1)).alias("n_rows"), latest(_ROW, _LATEST_BY).alias("_l")])
    return _with_latest(out)


LATEST_ROW_PER_ID_6S_WINDOW_SQL = """
SELECT id, to_timestamp(floor(time / 6) * 6) AS window_start,
       to_timestamp(floor(time / 6) * 6 + 6) AS window_end, count(*) AS n_rows,
       arg_max({'s': seq}, (time, clock, seq)).s AS seq, arg_max({'n': name}, (time, clock, seq)).n AS name,
       max(time) AS time
FROM keyed_events GROUP BY id, floor(time / 6)
"""


def sliding_event_latest(spark: SparkSession, base: str) -> DataFrame:
    """Per id, 6 s event-time windows every 3 s: row count and latest row."""
    ke = keyed_events(spark, base)
    out = time_windows(ke, ["id"], seconds_to_ts("time"), "6 seconds", "3 seconds",
                       aggs=[F.count(F.lit(1)).alias("n_rows"), latest(_ROW, _LATEST_BY).alias("_l")])
    return _with_latest(out)


LATEST_ROW_PER_ID_SLIDING_6S_3S_SQL = """
WITH w AS (
  SELECT k.*, s.ws FROM keyed_events k,
  LATERAL (SELECT (floor(k.time / 3) * 3) - 3 * i AS ws FROM range(0, 2) t(i)) s
  WHERE k.time < s.ws + 6
)
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 6) AS window_end,
       count(*) AS n_rows, arg_max({'s': seq}, (time, clock, seq)).s AS seq,
       arg_max({'n': name}, (time, clock, seq)).n AS name, max(time) AS time
FROM w GROUP BY id, ws
"""


def window_count_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Per id and 5 s processing-time window: row count with the bounds."""
    ke = keyed_events(spark, base)
    return time_windows(ke, ["id"], "clock", "5 seconds", aggs=[F.count(F.lit(1)).alias("n_rows")])


ROWS_PER_ID_5S_CLOCK_WINDOW_SQL = """
SELECT id, to_timestamp((epoch_us(clock) // 5000000) * 5) AS window_start,
       to_timestamp((epoch_us(clock) // 5000000) * 5 + 5) AS window_end, count(*) AS n_rows
FROM keyed_events GROUP BY ALL
"""


def window_reduce_finish(spark: SparkSession, base: str) -> DataFrame:
    """Per id and 10 s processing-time window: the latest row with the window start."""
    ke = keyed_events(spark, base)
    out = time_windows(ke, ["id"], "clock", "10 seconds", aggs=[latest(_ROW, _LATEST_BY).alias("_l")])
    return _with_latest(out.drop("window_end"))


LATEST_ROW_PER_ID_10S_CLOCK_WINDOW_SQL = """
SELECT id, to_timestamp((epoch_us(clock) // 10000000) * 10) AS window_start,
       arg_max({'s': seq}, (time, clock, seq)).s AS seq, arg_max({'n': name}, (time, clock, seq)).n AS name,
       max(time) AS time
FROM keyed_events GROUP BY id, epoch_us(clock) // 10000000
"""


def window_all_names(spark: SparkSession, base: str) -> DataFrame:
    """Over all ids, names arriving in each 5 s clock window joined in arrival order."""
    ke = keyed_events(spark, base)
    return time_windows(ke, [], "clock", "5 seconds", aggs=[
        F.count(F.lit(1)).alias("n_rows"),
        F.array_join(ordered_values("name", ["clock", "seq"]), ",").alias("names")])


NAMES_PER_5S_CLOCK_WINDOW_SQL = """
SELECT to_timestamp((epoch_us(clock) // 5000000) * 5) AS window_start,
       to_timestamp((epoch_us(clock) // 5000000) * 5 + 5) AS window_end, count(*) AS n_rows,
       coalesce(string_agg(name, ',' ORDER BY clock, seq), '') AS names
FROM keyed_events GROUP BY epoch_us(clock) // 5000000
"""


def tumbling_clock_min_age(spark: SparkSession, base: str) -> DataFrame:
    """Per class and 10 s processing-time window: the smallest age."""
    mr = member_records(spark, base).where(F.col("class_id").isNotNull())
    return time_windows(mr, ["class_id"], "clock", "10 seconds", aggs=[F.min("age").alias("min_age")])


MIN_AGE_PER_CLASS_10S_CLOCK_WINDOW_SQL = """
SELECT class_id, to_timestamp((epoch_us(clock) // 10000000) * 10) AS window_start,
       to_timestamp((epoch_us(clock) // 10000000) * 10 + 10) AS window_end, min(age) AS min_age
FROM member_records WHERE class_id IS NOT NULL GROUP BY ALL
"""


def sliding_clock_members(spark: SparkSession, base: str) -> DataFrame:
    """Per class, 5 s clock windows every 3 s: members in arrival order, mean age."""
    mr = member_records(spark, base).where(F.col("class_id").isNotNull())
    return time_windows(mr, ["class_id"], "clock", "5 seconds", "3 seconds", aggs=[
        ordered_values("seq", ["clock", "seq"]).alias("members"),
        F.avg("age").alias("avg_age")])


MEMBERS_PER_CLASS_SLIDING_5S_3S_SQL = """
WITH w AS (
  SELECT m.*, s.ws FROM member_records m,
  LATERAL (SELECT (epoch_us(m.clock) // 3000000) * 3000000 - 3000000 * i AS ws FROM range(0, 2) t(i)) s
  WHERE m.class_id IS NOT NULL AND epoch_us(m.clock) < s.ws + 5000000
)
SELECT class_id, make_timestamptz(ws) AS window_start, make_timestamptz(ws + 5000000) AS window_end,
       list(seq ORDER BY clock, seq) AS members, avg(age) AS avg_age
FROM w GROUP BY class_id, ws
"""


def window_token_count(spark: SparkSession, base: str) -> DataFrame:
    """Per 5 s window of arrival, count each comma-separated token of raw messages."""
    sm = read_table(spark, base, "sensor_messages").where(F.col("value").isNotNull())
    toks = sm.select("received_at", F.explode(F.split("value", ",", -1)).alias("token")) \
        .select("received_at", F.trim("token").alias("token")).where(F.col("token") != "")
    return time_windows(toks, ["token"], "received_at", "5 seconds",
                        aggs=[F.count(F.lit(1)).alias("n")]) \
        .select("window_start", "window_end", "token", "n")


TOKENS_PER_5S_ARRIVAL_WINDOW_SQL = """
WITH t AS (
  SELECT received_at, trim(unnest(string_split(value, ','))) AS token
  FROM sensor_messages WHERE value IS NOT NULL
)
SELECT to_timestamp((epoch_us(received_at) // 5000000) * 5) AS window_start,
       to_timestamp((epoch_us(received_at) // 5000000) * 5 + 5) AS window_end, token, count(*) AS n
FROM t WHERE token <> '' GROUP BY ALL
"""


def session_event_count(spark: SparkSession, base: str) -> DataFrame:
    """Per id, event-time sessions closed by a 5 s gap."""
    ke = keyed_events(spark, base)
    return sessions(ke, ["id"], seconds_to_ts("time"), "5 seconds",
                    aggs=[F.count(F.lit(1)).alias("n_rows")])


def _gap_session_sql(table: str, key: str, t_us: str, gap_us: str, extra: str = "") -> str:
    return f"""
WITH o AS (
  SELECT *, {t_us} AS t, {gap_us} AS g FROM {table}
), m AS (
  SELECT *, max(t + g) OVER (PARTITION BY {key} ORDER BY t, seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM o
), s AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR t > prev_end THEN 1 ELSE 0 END)
           OVER (PARTITION BY {key} ORDER BY t, seq) AS sid FROM m
)
SELECT {key}, make_timestamptz(min(t)) AS session_start, make_timestamptz(max(t + g)) AS session_end,
       count(*) AS n_rows{extra}
FROM s GROUP BY {key}, sid
"""


SESSIONS_PER_ID_5S_GAP_SQL = _gap_session_sql("keyed_events", "id", "time * 1000000", "5000000")


def session_clock_count(spark: SparkSession, base: str) -> DataFrame:
    """Per feed, processing-time sessions closed after 5 s without rows."""
    mr = member_records(spark, base)
    return sessions(mr, ["feed"], "clock", "5 seconds", aggs=[
        F.count(F.lit(1)).alias("n_rows"),
        F.min_by("seq", F.struct("clock", "seq")).alias("first_seq"),
        F.max_by("seq", F.struct("clock", "seq")).alias("last_seq")])


SESSIONS_PER_FEED_5S_CLOCK_GAP_SQL = _gap_session_sql(
    "member_records", "feed", "epoch_us(clock)", "5000000",
    ", arg_min(seq, (clock, seq)) AS first_seq, arg_max({'s': seq}, (clock, seq)).s AS last_seq")


def _dynamic_gap():
    # 3 s for ids from '2' upward in plain text order, else 5 s
    return F.when(F.col("id") >= F.lit("2"), F.lit("3 seconds")).otherwise(F.lit("5 seconds"))


def session_dynamic_event(spark: SparkSession, base: str) -> DataFrame:
    """Per id, event-time sessions with a per-row gap (3 s or 5 s by id)."""
    ke = keyed_events(spark, base)
    return sessions(ke, ["id"], seconds_to_ts("time"), _dynamic_gap(),
                    aggs=[F.count(F.lit(1)).alias("n_rows")])


SESSIONS_PER_ID_DYNAMIC_GAP_SQL = _gap_session_sql(
    "keyed_events", "id", "time * 1000000", "CASE WHEN id >= '2' THEN 3000000 ELSE 5000000 END")


def session_dynamic_clock(spark: SparkSession, base: str) -> DataFrame:
    """Per id, processing-time sessions with a per-row gap (3 s or 5 s by id)."""
    ke = keyed_events(spark, base)
    return sessions(ke, ["id"], "clock", _dynamic_gap(), aggs=[F.count(F.lit(1)).alias("n_rows")])


SESSIONS_PER_ID_DYNAMIC_CLOCK_GAP_SQL = _gap_session_sql(
    "keyed_events", "id", "epoch_us(clock)", "CASE WHEN id >= '2' THEN 3000000 ELSE 5000000 END")


_ARRIVAL = ["clock", "seq"]


def count_window_min(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Per class, consecutive pairs of arriving records: each complete pair's smallest age."""
    mr = member_records(spark, base).where(F.col("class_id").isNotNull())
    return count_tumbling(mr, ["class_id"], _ARRIVAL, 2, aggs=[
        F.max_by("seq", "_rn").alias("last_seq"), F.min("age").alias("min_age")], buckets=buckets) \
        .select("class_id", F.col("group_no").cast("bigint"), "last_seq", "min_age")


MIN_AGE_PER_CLASS_PAIR_SQL = """
WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY class_id ORDER BY clock, seq) AS rn
  FROM member_records WHERE class_id IS NOT NULL
)
SELECT class_id, (rn - 1) // 2 + 1 AS group_no, arg_max(seq, rn) AS last_seq, min(age) AS min_age
FROM n GROUP BY class_id, (rn - 1) // 2 HAVING count(*) = 2
"""


def count_sliding_min(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Per class, at every second arrival: the smallest age among the last four records."""
    mr = member_records(spark, base).where(F.col("class_id").isNotNull())
    out = count_sliding(mr, ["class_id"], _ARRIVAL, 4, 2, aggs=[
        F.max_by("seq", "_rn").alias("last_seq"), F.min("age").alias("min_age")], buckets=buckets)
    return out.select("class_id", F.col("row_no").cast("bigint"), "last_seq", "min_age")


MIN_AGE_PER_CLASS_LAST_FOUR_SQL = """
WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY class_id ORDER BY clock, seq) AS rn,
         min(age) OVER (PARTITION BY class_id ORDER BY clock, seq
                        ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS m
  FROM member_records WHERE class_id IS NOT NULL
)
SELECT class_id, rn AS row_no, seq AS last_seq, m AS min_age FROM n WHERE rn % 2 = 0
"""


def global_count_sum(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Over all records, after every third arrival: running age sum and the first name."""
    mr = member_records(spark, base).select("seq", "name", "age", "clock")
    run = scan.running(mr, [], _ARRIVAL, [
        scan.count("rows_so_far"),
        scan.total("sum_age", F.col("age").cast("bigint")),
        scan.earliest_by("_first", [F.col("clock"), F.col("seq")], F.col("name")),
    ], buckets=buckets)
    fired = run.where(F.col("rows_so_far") % 3 == 0)
    return fired.select((F.col("rows_so_far") / 3).cast("bigint").alias("fire_no"),
                        "rows_so_far", "sum_age", F.col("_first.v").alias("first_name"))


RUNNING_AGE_SUM_EVERY_THIRD_SQL = """
WITH n AS (
  SELECT row_number() OVER w AS rn, sum(age) OVER w AS s,
         first(name) OVER (ORDER BY clock, seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS f
  FROM member_records WINDOW w AS (ORDER BY clock, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT rn // 3 AS fire_no, rn AS rows_so_far, s::BIGINT AS sum_age, f AS first_name FROM n WHERE rn % 3 = 0
"""
