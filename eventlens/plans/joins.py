"""Join and merge jobs: interval joins, dimension enrichment, tagged unions."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import joins, routing
from ..operators.matcher import Pattern, match
from ..operators.udfs import keyed_process
from ..functions.columns import parse_datetime, parse_whole_number
from ..sources.parsing import sensor_readings
from ..sources.tables import keyed_events, read_table


def interval_join_by_name(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of rows with equal names where the right lies in the 10 minutes up to the left."""
    ke = keyed_events(spark, base).select("seq", "name", "time").where(F.col("name").isNotNull())
    j = joins.interval_join(ke, ke, ["name"], F.col("time") * 1_000_000, F.col("time") * 1_000_000, -600, 0)
    return j.select(F.col("l_name").alias("name"), F.col("l_seq").alias("left_seq"),
                    F.col("l_time").alias("left_time"), F.col("r_seq").alias("right_seq"),
                    F.col("r_time").alias("right_time"))


NAME_PAIRS_WITHIN_TEN_MINUTES_SQL = """
SELECT l.name, l.seq AS left_seq, l.time AS left_time, r.seq AS right_seq, r.time AS right_time
FROM keyed_events l JOIN keyed_events r
  ON l.name = r.name AND r.time BETWEEN l.time - 600 AND l.time
"""


def student_class_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Each student row with its class name from the latest version of the class dimension."""
    students = read_table(spark, base, "students")
    classes = read_table(spark, base, "class_updates")
    out = joins.enrich_latest(students, "class_id", classes, "id", ["clock", "seq"], {"class_name": "name"})
    return out.select("seq", "id", "name", "class_id", "class_name")


LATEST_CLASS_NAME_SQL = """
WITH d AS (SELECT id, arg_max({'n': name}, (clock, seq)).n AS class_name FROM class_updates GROUP BY id)
SELECT s.seq, s.id, s.name, s.class_id, d.class_name FROM students s LEFT JOIN d ON s.class_id = d.id
"""


def _named_sightings(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Student rows with the class name in force when they arrived (updates first on ties)."""
    return joins.asof_enrich(read_table(spark, base, "students"), "class_id", [F.col("clock"), F.lit(1), F.col("seq")],
                             read_table(spark, base, "class_updates"), "id", [F.col("clock"), F.lit(0), F.col("seq")], F.col("name"),
                             "class_name", buckets=buckets)


def student_class_asof(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Each student row with the class name in force when it arrived."""
    return _named_sightings(spark, base, buckets).select("seq", "id", "name", "class_id", "class_name")


CLASS_NAME_AS_OF_ARRIVAL_SQL = """
WITH u AS (
  SELECT seq, id AS key, NULL AS sid, NULL AS sname, name AS cname, clock, 0 AS side FROM class_updates
  UNION ALL
  SELECT seq, class_id, id, name, NULL, clock, 1 FROM students
), r AS (
  SELECT *, max(CASE WHEN side = 0 THEN {'c': clock, 'sd': side, 'seq': seq} END) OVER w AS last_key FROM u
  WINDOW w AS (PARTITION BY key ORDER BY clock, side, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT r.seq, r.sid AS id, r.sname AS name, r.key AS class_id,
       CASE WHEN r.key IS NULL THEN NULL ELSE c.name END AS class_name
FROM r LEFT JOIN class_updates c ON r.last_key.seq = c.seq AND r.key IS NOT NULL
WHERE r.side = 1
"""


def connect_student_class_streams(spark: SparkSession, base: str) -> DataFrame:
    """Student facts and class updates as one tagged stream of one shape, unmatched."""
    students = read_table(spark, base, "students").select("seq", "id", "name", "class_id", "clock")
    classes = read_table(spark, base, "class_updates").select("seq", "id", "name", "clock")
    out = routing.tagged_union({"student": students, "class": classes}, "side")
    return out.select("side", "seq", "id", "name", "class_id", "clock")


TAGGED_STUDENT_CLASS_UNION_SQL = """
SELECT 'student' AS side, seq, id, name, class_id, clock FROM students
UNION ALL
SELECT 'class', seq, id, name, NULL, clock FROM class_updates
"""


def union_temperature_feeds(spark: SparkSession, base: str) -> DataFrame:
    """Temperatures from device rows and sensor messages in one table of one shape."""
    devices_raw = read_table(spark, base, "device_readings")
    # every qualifying row counts here, repeats included, so parse without de-duplication
    valid_dev = devices_raw.select(
        F.lit("device").alias("source"), F.col("sensor_mac").alias("sensor"),
        parse_datetime("reading_time").alias("event_time"),
        parse_whole_number("temperature").cast("double").alias("temperature"))
    valid_dev = valid_dev.where(F.col("event_time").isNotNull() & F.col("temperature").isNotNull())
    readings, _ = sensor_readings(read_table(spark, base, "sensor_messages"))
    msgs = readings.select(F.lit("message").alias("source"), F.col("sensor_id").alias("sensor"),
                           "event_time", "temperature")
    return valid_dev.unionByName(msgs)


SENSOR_READINGS_CTE = r"""
sensor_readings AS (
  SELECT topic, partition_id, message_offset, f[1] AS sensor_id,
         to_timestamp(TRY_CAST(f[2] AS BIGINT)) AS event_time, TRY_CAST(f[3] AS DOUBLE) AS temperature, received_at
  FROM (SELECT *, list_transform(string_split(value, ','), lambda x: trim(x, ' ')) AS f FROM sensor_messages)
  WHERE value IS NOT NULL AND len(f) >= 3 AND f[1] <> ''
    AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
)"""

MERGED_TEMPERATURES_SQL = "WITH " + SENSOR_READINGS_CTE + r""",
dev AS (
  SELECT 'device' AS source, sensor_mac AS sensor,
         CASE WHEN regexp_full_match(reading_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN TRY_CAST(strptime(reading_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) END AS event_time,
         CASE WHEN regexp_full_match(trim(temperature, ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(temperature, ' ') AS INTEGER)::DOUBLE END AS temperature
  FROM device_readings
)
SELECT * FROM dev WHERE event_time IS NOT NULL AND temperature IS NOT NULL
UNION ALL
SELECT 'message', sensor_id, event_time, temperature FROM sensor_readings
"""


def student_class_transfers(spark: SparkSession, base: str) -> DataFrame:
    """Each sighting of a student in another class than at the sighting before, with both classes' names."""
    seen = _named_sightings(spark, base).where("class_id IS NOT NULL")
    moved = Pattern.begin("from", F.lit(True)).next("to", F.lit(True)).where_iterative(
        lambda row, matched: row["class_id"] != matched["from"][0]["class_id"], ["class_id"])
    moves = match(seen, "id", ["clock", "seq"], "clock", moved).select("start_seq", "end_seq")
    side = lambda name: seen.select(F.col("seq").alias(f"{name}_seq"), F.col("class_id").alias(f"{name}_class"),
                                    F.col("class_name").alias(f"{name}_name"), F.col("clock").alias(f"{name}_at"), F.col("id").alias(f"{name}_id"))
    return (moves.join(side("from"), F.col("start_seq") == F.col("from_seq")).join(side("to"), F.col("end_seq") == F.col("to_seq"))
            .select(F.col("to_seq").alias("seq"), F.col("to_id").alias("id"), "from_class", "to_class", "from_name", "to_name",
                    F.col("from_at").alias("last_seen_at"), F.col("to_at").alias("moved_at")))


CLASS_TRANSFERS_SQL = "WITH s AS (" + CLASS_NAME_AS_OF_ARRIVAL_SQL + """),
o AS (
  SELECT s.*, t.clock, lag({'c': s.class_id, 'n': s.class_name, 'at': t.clock}) OVER (PARTITION BY s.id ORDER BY t.clock, s.seq) AS p
  FROM s JOIN students t USING (seq) WHERE s.class_id IS NOT NULL
)
SELECT seq, id, p.c AS from_class, class_id AS to_class, p.n AS from_name, class_name AS to_name, p.at AS last_seen_at, clock AS moved_at
FROM o WHERE p.c <> class_id
"""


def class_name_periods(spark: SparkSession, base: str) -> DataFrame:
    """Periods in which each class had one name, with the number of students seen in the class meanwhile.

    A user function sees each class's updates with their arrival times and
    yields the periods.  Every sighting then looks up the period it falls in,
    so none is compared with a class's other periods.
    """
    def periods(key: tuple, rows: dict) -> Iterator[tuple]:
        start = None
        for seq, name, at in zip(rows["seq"], rows["name"], rows["clock"]):
            name, at = (None if name is None or name != name else name), int(at)
            if start and start[1] == name:
                continue
            if start:
                yield (start[0], key[0], start[1], start[2], at)
            start = int(seq), name, at
        yield (start[0], key[0], start[1], start[2], None)

    updates = read_table(spark, base, "class_updates").select("seq", "id", "name", F.unix_micros("clock").alias("clock"))
    found = keyed_process(updates, ["id"], ["clock", "seq"], periods, "seq long, id string, name string, from_us long, to_us long")
    students = read_table(spark, base, "students").select("class_id", F.unix_micros("clock").alias("at"))
    # a sighting comes after all periods that start at the same time
    seen = joins.asof_enrich(students, "class_id", [F.col("at"), F.lit(1), F.lit(0).cast("long")], found, "id",
                             [F.col("from_us"), F.lit(0), F.col("seq")], F.col("seq"), "seq")
    counts = seen.where("seq IS NOT NULL").groupBy("seq").agg(F.count("*").alias("n"))
    return found.join(counts, "seq", "left").select("seq", "id", "name", F.timestamp_micros("from_us").alias("valid_from"),
                                                    F.timestamp_micros("to_us").alias("valid_to"), F.coalesce("n", F.lit(0)).alias("n_sightings"))


CLASS_NAME_PERIODS_SQL = """
WITH u AS (
  SELECT *, row_number() OVER w AS rn, lag(name) OVER w AS before FROM class_updates WINDOW w AS (PARTITION BY id ORDER BY clock, seq)
), p AS (
  SELECT seq, id, name, clock AS valid_from, lead(clock) OVER (PARTITION BY id ORDER BY clock, seq) AS valid_to
  FROM u WHERE rn = 1 OR name IS DISTINCT FROM before
)
SELECT p.*, (SELECT count(*) FROM students s WHERE s.class_id = p.id AND s.clock >= valid_from AND (valid_to IS NULL OR s.clock < valid_to)) AS n_sightings
FROM p
"""
