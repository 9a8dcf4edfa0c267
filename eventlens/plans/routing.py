"""Routing, layout and user-function jobs."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import routing, udfs
from ..sources.parsing import json_object, json_text
from ..sources.sinks import write_bucketed, write_labelled
from ..sources.tables import keyed_events, member_records, read_table

# ------------------------------------------------------------------ routing


def member_age_routing(spark: SparkSession, base: str) -> DataFrame:
    """Even ages as numbers and odd ages as ``odd-<age>`` labels, told apart by ``branch`` in one pass."""
    even = F.col("age") % 2 == 0
    return member_records(spark, base).where("age IS NOT NULL").select(
        "seq", F.when(even, "even").otherwise("odd").alias("branch"), F.when(even, F.col("age")).alias("age"),
        F.when(~even, F.concat(F.lit("odd-"), F.col("age").cast("string"))).alias("label"))


def write_member_age_routing(spark: SparkSession, base: str, out_dir: str) -> None:
    """Deliver the even and odd branches as separate outputs (one folder per branch)."""
    write_labelled(member_age_routing(spark, base), out_dir, "branch")


AGE_PARITY_ROUTING_SQL = """
SELECT seq, 'even' AS branch, age, NULL::VARCHAR AS label FROM member_records WHERE age % 2 = 0
UNION ALL
SELECT seq, 'odd', NULL::INTEGER, 'odd-' || age::VARCHAR FROM member_records WHERE age % 2 <> 0
"""


def process_stamp_filter(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose id sorts after '10' as text, with name and arrival clock."""
    ke = keyed_events(spark, base)
    return ke.where(F.col("id") > F.lit("10")).select("seq", "id", "name", "clock")


ID_AFTER_TEN_AS_TEXT_SQL = """
SELECT seq, id, name, clock FROM keyed_events WHERE id > '10'
"""

# ------------------------------------------------------------------ layout

LAYOUT_BUCKETS = 64
LAYOUT_SEED = 42


def layout_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Keyed events with a bucket in [0, 64) that keeps each id's rows together."""
    ke = keyed_events(spark, base)
    return ke.withColumn("bucket", routing.bucket_by_key(["id"], LAYOUT_BUCKETS))


def layout_rebalance(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Keyed events spread round-robin over 64 buckets, sizes within one row."""
    ke = keyed_events(spark, base)
    return routing.bucket_round_robin(ke, ["seq"], LAYOUT_BUCKETS, buckets=buckets) \
        .select("seq", "id", "name", "time", "clock", "bucket")


def layout_random(spark: SparkSession, base: str) -> DataFrame:
    """Keyed events in pseudo-random buckets that depend only on seq and the seed."""
    ke = keyed_events(spark, base)
    return ke.withColumn("bucket", routing.bucket_random("seq", LAYOUT_BUCKETS, LAYOUT_SEED))


def layout_custom_parity(spark: SparkSession, base: str) -> DataFrame:
    """Keyed events routed to bucket id mod 2; a non-numeric id fails the job."""
    ke = keyed_events(spark, base)
    return ke.select("seq", "id", routing.bucket_whole_number_mod("id", 2).alias("bucket"))


ID_PARITY_BUCKET_SQL = """
SELECT seq, id, (CAST(id AS HUGEINT) % 2)::INTEGER AS bucket FROM keyed_events
"""


def write_layout(df: DataFrame, path: str, n: int = LAYOUT_BUCKETS) -> str:
    """Write a layout result split into ``n`` parts by its bucket column."""
    return write_bucketed(df, path, "bucket", n)


# ------------------------------------------------------------------ user functions


class ScaleAge(udfs.RichMap):
    """Multiplies ages by a factor fixed when the function is built."""

    def __init__(self, factor: int):
        self.factor = factor
        self.ready = False

    def open(self) -> None:
        self.ready = True

    def map(self, batch: pd.DataFrame) -> pd.DataFrame:
        if not self.ready:
            raise RuntimeError("open() was not called")
        scaled = batch["age"].astype("Int64") * self.factor
        return pd.DataFrame({"seq": batch["seq"], "scaled_age": scaled})

    def close(self) -> None:
        self.ready = False


def udf_rich_map_scale(spark: SparkSession, base: str, factor: int = 5) -> DataFrame:
    """Each record's age times a factor, through a user map with set-up and clean-up."""
    mr = member_records(spark, base).select("seq", "age")
    return udfs.rich_map(mr, ScaleAge(factor), "seq bigint, scaled_age bigint")


SCALED_AGE_SQL = """
SELECT seq, age::BIGINT * 5 AS scaled_age FROM member_records
"""


def _name_counts(key: tuple, start_us: int, end_us: int, rows: dict):
    """Demo window function: one row per distinct non-null name with its count."""
    counts = Counter(n for n in rows["name"] if n is not None)
    return [(key[0], start_us, end_us, name, n) for name, n in counts.items()]


def user_window_function(spark: SparkSession, base: str) -> DataFrame:
    """Per id and 10 s clock window, a user function emits each name's count with the bounds."""
    ke = keyed_events(spark, base).select(
        "id", "seq", "name", "clock",
        F.unix_micros(F.col("clock")).alias("_c")).withColumn(
        "window_start", F.col("_c") - F.pmod(F.col("_c"), F.lit(10_000_000))).drop("_c")
    out = udfs.window_function(ke, ["id"], "window_start", 10, ["clock", "seq"], _name_counts,
                               "id string, window_start bigint, window_end bigint, name string, n bigint")
    return out.select("id", F.timestamp_micros("window_start").alias("window_start"),
                      F.timestamp_micros("window_end").alias("window_end"), "name", "n")


NAME_COUNTS_PER_ID_10S_CLOCK_WINDOW_SQL = """
SELECT id, to_timestamp((epoch_us(clock) // 10000000) * 10) AS window_start,
       to_timestamp((epoch_us(clock) // 10000000) * 10 + 10) AS window_end, name, count(*) AS n
FROM keyed_events WHERE name IS NOT NULL GROUP BY ALL
"""


def _later_of(a: tuple, b: tuple) -> tuple:
    """Demo reduce: keep the row with the larger time; the later arrival wins ties."""
    return b if b[2] >= a[2] else a


class MeanTime(udfs.Accumulator):
    """Demo accumulator: row count and mean event time."""

    def create(self):
        return (0, 0)

    def add(self, acc, row):
        return (acc[0] + 1, acc[1] + int(row[0]))

    def merge(self, a, b):
        return (a[0] + b[0], a[1] + b[1])

    def result(self, acc):
        return (acc[0], acc[1] / acc[0])


def user_reduce_accumulate(spark: SparkSession, base: str) -> DataFrame:
    """Per id and 10 s clock window: a user reduce (latest row) and a user accumulator (mean time)."""
    ke = keyed_events(spark, base).withColumn(
        "window_start", F.unix_micros("clock") - F.pmod(F.unix_micros("clock"), F.lit(10_000_000)))
    reduced = udfs.reduce_windows(ke, ["id"], "window_start", ["clock", "seq"], ["seq", "name", "time"],
                                  _later_of, "id string, window_start bigint, seq bigint, name string, time bigint")
    acc = udfs.accumulate_windows(ke, ["id"], "window_start", ["time"], MeanTime(),
                                  "id string, window_start bigint, n_rows bigint, mean_time double")
    out = reduced.join(acc, ["id", "window_start"])
    return out.select("id", F.timestamp_micros("window_start").alias("window_start"), "n_rows", "mean_time",
                      F.col("seq").alias("latest_seq"), F.col("name").alias("latest_name"),
                      F.col("time").alias("latest_time"))


REDUCE_AND_MEAN_PER_ID_10S_CLOCK_WINDOW_SQL = """
SELECT id, to_timestamp((epoch_us(clock) // 10000000) * 10) AS window_start, count(*) AS n_rows,
       avg(time) AS mean_time, arg_max({'s': seq}, (time, clock, seq)).s AS latest_seq,
       arg_max({'n': name}, (time, clock, seq)).n AS latest_name, max(time) AS latest_time
FROM keyed_events GROUP BY id, epoch_us(clock) // 10000000
"""


# ------------------------------------------------------------------ logs and requests


def app_log_feeds(spark: SparkSession, base: str) -> DataFrame:
    """Each app log line once for every feed it belongs to: that of its channel and that of its operating system."""
    line = read_table(spark, base, "app_logs").select("received_at", json_object(F.col("line")).alias("_v"))
    tags = F.array_compact(F.array(*[F.concat(F.lit(f"{name}:"), json_text(F.col("_v"), name)) for name in ("ch", "os")]))
    return line.select(F.explode(tags).alias("feed"), json_text(F.col("_v"), "mid").alias("mid"), json_text(F.col("_v"), "uid").alias("uid"),
                       "received_at")


def write_app_log_feeds(spark: SparkSession, base: str, out_dir: str) -> None:
    """Write each feed of :func:`app_log_feeds` as an output of its own."""
    write_labelled(app_log_feeds(spark, base), out_dir, "feed")


FEEDS_OF_LOG_LINES_SQL = """
WITH j AS (SELECT received_at, CASE WHEN json_valid(line) THEN line::JSON END AS v FROM app_logs),
o AS (SELECT * FROM j WHERE json_type(v) = 'OBJECT'),
t AS (
  SELECT 'ch:' || (v ->> 'ch') AS feed, * FROM o WHERE json_type(v, '$.ch') = 'VARCHAR'
  UNION ALL SELECT 'os:' || (v ->> 'os'), * FROM o WHERE json_type(v, '$.os') = 'VARCHAR'
)
SELECT feed, CASE WHEN json_type(v, '$.mid') = 'VARCHAR' THEN v ->> 'mid' END AS mid,
       CASE WHEN json_type(v, '$.uid') = 'VARCHAR' THEN v ->> 'uid' END AS uid, received_at
FROM t
"""


class QueryParameters:
    """Table function: the parameters of an address, as they are written."""

    def eval(self, url: str):
        pieces = (url or "").partition("?")[2].split("&")
        for position, piece in enumerate(filter(None, pieces), 1):
            name, equals, value = piece.partition("=")
            yield position, name, value if equals else None


def is_ipv4(rows: pd.DataFrame) -> pd.Series:
    """Filter: addresses of four numbers up to 255."""
    number = "(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
    return rows["ip"].astype("string").str.fullmatch(rf"{number}(\.{number}){{3}}")


def login_request_params(spark: SparkSession, base: str) -> DataFrame:
    """The query parameters of all requests from well-formed addresses, one per row."""
    logins = udfs.udf_filter(read_table(spark, base, "login_events"), is_ipv4, ["ip"])
    split = udfs.flat_map_udtf(logins, QueryParameters, "position int, name string, value string", ["operate_url"])
    return split.select("received_at", "username", "ip", "position", "name", "value")


REQUEST_PARAMETERS_SQL = r"""
WITH f AS (
  SELECT received_at, username, ip, list_filter(string_split(substr(operate_url, strpos(operate_url, '?') + 1), '&'), lambda x: x <> '') AS p
  FROM login_events
  WHERE regexp_full_match(ip, '[0-9]{1,3}(\.[0-9]{1,3}){3}') AND list_max(list_transform(string_split(ip, '.'), lambda x: TRY_CAST(x AS INT))) <= 255
    AND strpos(operate_url, '?') > 0
), e AS (SELECT received_at, username, ip, unnest(p) AS piece, generate_subscripts(p, 1) AS position FROM f)
SELECT received_at, username, ip, position::INT AS position, split_part(piece, '=', 1) AS name,
       CASE WHEN strpos(piece, '=') > 0 THEN substr(piece, strpos(piece, '=') + 1) END AS value
FROM e
"""
