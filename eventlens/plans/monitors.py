"""Monitoring jobs: unpaid orders, overheating, login address changes, timers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import monitors, timers
from ..operators.windows import sessions
from ..sources.parsing import parse_device_readings, parse_order_events, sensor_readings
from ..sources.sinks import write_labelled
from ..sources.tables import keyed_events, read_table
from .joins import SENSOR_READINGS_CTE

# ------------------------------------------------------------------ orders

ORDER_TIMEOUT_SECONDS = 900


def order_payment_timeout(spark: SparkSession, base: str) -> DataFrame:
    """Per order, each creation with its first payment within 15 minutes, or a timeout.

    Among payments with equal time the earliest arrival wins; payments equal
    in both are ordered by price, a missing price first.
    """
    valid, _ = parse_order_events(read_table(spark, base, "order_events"))
    out = monitors.order_timeouts(valid, "order_id", "event_time", F.col("status") == "1",
                                  F.col("status") == "2", ORDER_TIMEOUT_SECONDS, ["received_at", "price"],
                                  ["status", "price"])
    return out.select("order_id", "created_at", "outcome", "status", "event_time", "price", "timeout_at")


def write_order_payment_timeout(spark: SparkSession, base: str, out_dir: str) -> None:
    """Write paid matches and timed-out orders as separate outputs, and the
    rows whose time does not parse to a quarantine."""
    _, rejects = parse_order_events(read_table(spark, base, "order_events"))
    write_labelled(order_payment_timeout(spark, base), f"{out_dir}/results", "outcome")
    rejects.write.mode("overwrite").parquet(f"{out_dir}/quarantine")


ORDER_TIMEOUTS_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM order_events),
o AS (
  SELECT *, CASE WHEN regexp_full_match(order_create_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 THEN TRY_CAST(strptime(order_create_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) END AS t
  FROM d
), c AS (SELECT * FROM o WHERE t IS NOT NULL AND status = '1'),
p AS (SELECT * FROM o WHERE t IS NOT NULL AND status = '2'),
m AS (
  SELECT c.order_id, c.t AS created_at, c.price AS c_price, c.received_at AS c_recv,
         arg_min({'s': p.status, 't': p.t, 'pr': p.price}, (p.t, p.received_at, coalesce(p.price, -1e308))) AS pay
  FROM c LEFT JOIN p ON p.order_id = c.order_id AND p.t >= c.t AND p.t < c.t + INTERVAL 900 SECOND
  GROUP BY c.order_id, c.t, c.price, c.received_at, c.status
)
SELECT order_id, created_at, CASE WHEN pay.t IS NULL THEN 'timeout' ELSE 'paid' END AS outcome,
       CASE WHEN pay.t IS NULL THEN '1' ELSE pay.s END AS status,
       CASE WHEN pay.t IS NULL THEN created_at ELSE pay.t END AS event_time,
       CASE WHEN pay.t IS NULL THEN c_price ELSE pay.pr END AS price,
       CASE WHEN pay.t IS NULL THEN created_at + INTERVAL 900 SECOND END AS timeout_at
FROM m
"""


def payments_unclaimed(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Payments that settle no created order in time, with the reason."""
    valid, _ = parse_order_events(read_table(spark, base, "order_events"))
    return monitors.unclaimed_payments(valid, "order_id", "event_time", F.col("status") == "1", F.col("status") == "2",
                                       ORDER_TIMEOUT_SECONDS, ["received_at", "price"], buckets=buckets)


UNCLAIMED_PAYMENTS_SQL = r"""
WITH o AS (
  SELECT * FROM (SELECT DISTINCT *, CASE WHEN regexp_full_match(order_create_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    THEN TRY_CAST(strptime(order_create_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) END AS t FROM order_events) WHERE t IS NOT NULL
), p AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY t, received_at, price NULLS FIRST) AS n FROM o WHERE status = '2'
), c AS (SELECT order_id, t FROM o WHERE status = '1'),
claimed AS (
  SELECT DISTINCT order_id, n FROM (
    SELECT c.order_id, c.t, min(p.n) AS n FROM c JOIN p ON p.order_id = c.order_id AND p.t >= c.t AND p.t < c.t + INTERVAL 900 SECOND
    GROUP BY c.order_id, c.t)
), l AS (SELECT p.*, (SELECT max(c.t) FROM c WHERE c.order_id = p.order_id AND c.t <= p.t) AS last FROM p)
SELECT order_id, t AS paid_at, received_at, price, last AS last_created_at,
       CASE WHEN last IS NULL THEN 'no_creation' WHEN t >= last + INTERVAL 900 SECOND THEN 'late' ELSE 'extra' END AS reason
FROM l ANTI JOIN claimed USING (order_id, n)
"""

# ------------------------------------------------------------------ sensors


def device_readings_clean(spark: SparkSession, base: str) -> DataFrame:
    """Typed, de-duplicated device readings; rows that do not parse go to quarantine."""
    valid, _ = parse_device_readings(read_table(spark, base, "device_readings"))
    return valid.select("sensor_mac", "device_mac", "temperature", "dampness", "pressure", "reading_time",
                        "received_at")


def write_device_readings_clean(spark: SparkSession, base: str, out_dir: str) -> None:
    """Write the clean table and the quarantine (raw row and reason)."""
    valid, rejects = parse_device_readings(read_table(spark, base, "device_readings"))
    valid.drop("reading_time_text", "temperature_text").write.mode("overwrite").parquet(f"{out_dir}/clean")
    rejects.write.mode("overwrite").parquet(f"{out_dir}/quarantine")


VALID_DEVICE_READINGS_CTE = r"""
WITH d AS (SELECT DISTINCT * FROM device_readings),
v AS (
  SELECT sensor_mac, device_mac, TRY_CAST(trim(temperature, ' ') AS INTEGER) AS temperature,
         CASE WHEN regexp_full_match(trim(dampness, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(dampness, ' ') AS DOUBLE) END AS dampness,
         CASE WHEN regexp_full_match(trim(pressure, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(pressure, ' ') AS DOUBLE) END AS pressure,
         TRY_CAST(strptime(reading_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) AS reading_ts,
         reading_time AS reading_text, trim(temperature, ' ') AS temp_text, received_at
  FROM d
  WHERE regexp_full_match(trim(temperature, ' '), '[+-]?[0-9]+')
    AND TRY_CAST(trim(temperature, ' ') AS INTEGER) IS NOT NULL
    AND regexp_full_match(reading_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND TRY_CAST(strptime(reading_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) IS NOT NULL
)"""

CLEAN_DEVICE_READINGS_SQL = VALID_DEVICE_READINGS_CTE + """
SELECT sensor_mac, device_mac, temperature, dampness, pressure, reading_ts AS reading_time, received_at FROM v
"""


def device_overheat_alert(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, every run of three or more readings of at least 40 degrees within 3 minutes."""
    valid, _ = parse_device_readings(read_table(spark, base, "device_readings"))
    order = ["reading_time", "received_at", "device_mac", "temperature_text", "dampness", "pressure"]
    out = monitors.hot_runs(valid, "sensor_mac", order, "reading_time", F.col("temperature") >= 40, 3, 180,
                            F.col("reading_time_text"), F.col("temperature_text"),
                            {"device_mac": F.col("device_mac")})
    return out.select("sensor_mac", "first_time", "last_time", "n_readings", "device_mac", "readings")


OVERHEAT_RUNS_SQL = VALID_DEVICE_READINGS_CTE + """,
h AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_mac
             ORDER BY reading_ts, received_at, device_mac, temp_text, dampness, pressure) AS hn
  FROM v WHERE temperature >= 40
), s AS (
  SELECT i.sensor_mac, i.hn AS i, j.hn AS j, i.reading_ts AS first_time, j.reading_ts AS last_time,
         j.device_mac
  FROM h i JOIN h j ON i.sensor_mac = j.sensor_mac AND j.hn >= i.hn + 2
   AND j.reading_ts < i.reading_ts + INTERVAL 180 SECOND
), e AS (
  SELECT s.*, x.reading_text AS k, x.temp_text AS val, x.hn
  FROM s JOIN h x ON x.sensor_mac = s.sensor_mac AND x.hn BETWEEN s.i AND s.j
), dd AS (
  SELECT sensor_mac, i, j, first_time, last_time, device_mac, k, arg_max(val, hn) AS val
  FROM e GROUP BY ALL
)
SELECT sensor_mac, first_time, last_time, (j - i + 1) AS n_readings, device_mac, map(list(k), list(val)) AS readings
FROM dd GROUP BY sensor_mac, i, j, first_time, last_time, device_mac
"""


def sensor_message_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Typed readings from raw topic messages; lines that do not parse go to quarantine."""
    readings, _ = sensor_readings(read_table(spark, base, "sensor_messages"))
    return readings


def write_sensor_message_ingest(spark: SparkSession, base: str, out_dir: str) -> None:
    """Write parsed readings and the quarantine of raw rejected messages."""
    readings, quarantine = sensor_readings(read_table(spark, base, "sensor_messages"))
    readings.write.mode("overwrite").parquet(f"{out_dir}/readings")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")


def sensor_rising_alert(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Alert when a sensor's temperature keeps rising for 10 s of arrival time without a fall."""
    readings, _ = sensor_readings(read_table(spark, base, "sensor_messages"))
    return timers.rising_alerts(readings, "sensor_id", ["received_at", "partition_id", "message_offset"],
                                "received_at", "temperature", 10.0, buckets=buckets)


# ------------------------------------------------------------------ logins


def _logins(spark: SparkSession, base: str) -> DataFrame:
    le = read_table(spark, base, "login_events").dropDuplicates()
    return le.where(F.col("username").isNotNull() & F.col("ip").isNotNull())


_LOGIN_ORDER = ["received_at", "ip", "operate_url", "login_time"]


def login_ip_change_pattern(spark: SparkSession, base: str) -> DataFrame:
    """Per user, each login with the first later login from another IP within 120 s."""
    out = monitors.first_change_within(_logins(spark, base), "username", "received_at", "ip", _LOGIN_ORDER,
                                       ["ip", "operate_url", "received_at"], 120)
    return out.select("username", "earlier_ip", F.col("earlier_operate_url").alias("earlier_url"),
                      F.col("earlier_received_at").alias("earlier_at"), "later_ip",
                      F.col("later_operate_url").alias("later_url"), F.col("later_received_at").alias("later_at"))


IP_CHANGE_PAIRS_SQL = """
WITH l AS (SELECT DISTINCT * FROM login_events WHERE username IS NOT NULL AND ip IS NOT NULL),
p AS (
  SELECT a.username, a.ip AS earlier_ip, a.operate_url AS earlier_url, a.received_at AS earlier_at,
         arg_min({'ip': b.ip, 'u': b.operate_url, 't': b.received_at},
                 (b.received_at, b.ip, b.operate_url, b.login_time)) AS nb
  FROM l a JOIN l b ON a.username = b.username AND b.received_at > a.received_at AND b.ip <> a.ip
  GROUP BY a.username, a.ip, a.operate_url, a.received_at, a.login_time
)
SELECT username, earlier_ip, earlier_url, earlier_at, nb.ip AS later_ip, nb.u AS later_url, nb.t AS later_at
FROM p WHERE nb.t < earlier_at + INTERVAL 120 SECOND
"""


def login_ip_change_state(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Per user, every login; at an IP change also the first login of the previous IP run."""
    le = _logins(spark, base).select("username", "ip", "operate_url", "received_at", "login_time")
    out = monitors.address_runs(le, "username", _LOGIN_ORDER, "ip", ["ip", "operate_url", "received_at"],
                                buckets=buckets)
    return out.select("username", "ip", "operate_url", "received_at", "changed", "stored_ip",
                      F.col("stored_operate_url").alias("stored_url"),
                      F.col("stored_received_at").alias("stored_at"))


IP_RUN_STATE_SQL = """
WITH l AS (SELECT DISTINCT * FROM login_events WHERE username IS NOT NULL AND ip IS NOT NULL),
o AS (
  SELECT *, lag(ip) OVER w AS prev_ip, row_number() OVER w AS rn FROM l
  WINDOW w AS (PARTITION BY username ORDER BY received_at, ip, operate_url, login_time)
), s AS (
  SELECT *, rn = 1 OR ip <> prev_ip AS st FROM o
), r AS (
  SELECT *, sum(CASE WHEN st THEN 1 ELSE 0 END) OVER (PARTITION BY username ORDER BY rn) AS run FROM s
), f AS (SELECT username, run, ip AS f_ip, operate_url AS f_url, received_at AS f_at FROM r WHERE st)
SELECT r.username, r.ip, r.operate_url, r.received_at, (r.st AND r.rn > 1) AS changed,
       CASE WHEN r.st AND r.rn > 1 THEN f.f_ip END AS stored_ip,
       CASE WHEN r.st AND r.rn > 1 THEN f.f_url END AS stored_url,
       CASE WHEN r.st AND r.rn > 1 THEN f.f_at END AS stored_at
FROM r LEFT JOIN f ON f.username = r.username AND f.run = r.run - 1
"""

# ------------------------------------------------------------------ timers

WATCHED_ID = "7"


def delayed_followup(spark: SparkSession, base: str, watched_id: str = WATCHED_ID) -> DataFrame:
    """Echo every row, plus one follow-up 10 s (clock) after rows of the watched id."""
    ke = keyed_events(spark, base)
    return timers.delayed_followups(ke, "id", "clock", F.col("id") == watched_id, 10.0,
                                    {"seq": F.col("seq"), "name": F.col("name")}) \
        .select("kind", "id", "seq", "name", "at")


DELAYED_FOLLOWUPS_SQL = """
SELECT 'row' AS kind, id, seq, name, clock AS at FROM keyed_events
UNION ALL
SELECT DISTINCT 'timer', id, NULL::BIGINT, NULL::VARCHAR,
       make_timestamptz(((epoch_us(clock) + 10000000) // 1000) * 1000)
FROM keyed_events WHERE id = '7'
"""


PARSED_SENSOR_READINGS_SQL = "WITH " + SENSOR_READINGS_CTE + "\nSELECT * FROM sensor_readings\n"


# ------------------------------------------------------------------ health reports

GAP_SECONDS = 60


def sensor_reading_gaps(spark: SparkSession, base: str, min_gap_seconds: float = GAP_SECONDS,
                        buckets: int | None = None) -> DataFrame:
    """Per sensor, silences longer than a minute between consecutive readings (by arrival).

    Uses the skew-safe previous-row scan, so a chatty sensor is not one task.
    Returns ``sensor_id, gap_start, gap_end, gap_seconds``.
    """
    from ..operators import scan
    readings, _ = sensor_readings(read_table(spark, base, "sensor_messages"))
    order = ["received_at", "partition_id", "message_offset"]
    x = scan.running(readings, ["sensor_id"], order, [scan.previous("_p", order, F.col("received_at"))],
                     buckets=buckets)
    gap = (F.unix_micros("received_at") - F.unix_micros(F.col("_p.v.x"))) / 1e6
    return x.where(F.col("_p").isNotNull() & (gap > min_gap_seconds)).select(
        "sensor_id", F.col("_p.v.x").alias("gap_start"), F.col("received_at").alias("gap_end"),
        gap.alias("gap_seconds"))


def _gaps_sql() -> str:
    return "WITH " + SENSOR_READINGS_CTE + """,
g AS (
  SELECT sensor_id, received_at,
         lag(received_at) OVER (PARTITION BY sensor_id ORDER BY received_at, partition_id, message_offset) AS prev
  FROM sensor_readings
)
SELECT sensor_id, prev AS gap_start, received_at AS gap_end,
       (epoch_us(received_at) - epoch_us(prev)) / 1e6 AS gap_seconds
FROM g WHERE prev IS NOT NULL AND (epoch_us(received_at) - epoch_us(prev)) / 1e6 > 60
"""


SENSOR_SILENCES_SQL = _gaps_sql()


def order_payment_latency(spark: SparkSession, base: str) -> DataFrame:
    """Per hour of order creation: orders created, paid in time and timed out,
    and the mean and largest seconds from creation to payment."""
    res = order_payment_timeout(spark, base)
    delay = F.when(F.col("outcome") == "paid",
                   (F.unix_micros("event_time") - F.unix_micros("created_at")) / 1e6)
    return res.groupBy(F.date_trunc("hour", "created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_created"),
        F.count(F.when(F.col("outcome") == "paid", 1)).alias("n_paid"),
        F.count(F.when(F.col("outcome") == "timeout", 1)).alias("n_timeout"),
        F.avg(delay).alias("mean_delay_seconds"), F.max(delay).alias("max_delay_seconds"))


HOURLY_PAYMENT_LATENCY_SQL = "WITH r AS (" + ORDER_TIMEOUTS_SQL + """)
SELECT date_trunc('hour', created_at) AS hour, count(*) AS n_created,
       count(*) FILTER (WHERE outcome = 'paid') AS n_paid, count(*) FILTER (WHERE outcome = 'timeout') AS n_timeout,
       avg(CASE WHEN outcome = 'paid' THEN (epoch_us(event_time) - epoch_us(created_at)) / 1e6 END) AS mean_delay_seconds,
       max(CASE WHEN outcome = 'paid' THEN (epoch_us(event_time) - epoch_us(created_at)) / 1e6 END) AS max_delay_seconds
FROM r GROUP BY 1
"""


def orders_paid_twice(spark: SparkSession, base: str) -> DataFrame:
    """Orders with more than one distinct payment: how many, when, and how much.

    Exact repeats count once; payments whose time does not parse are left
    out.  A plain aggregation by order, so each task pre-aggregates before
    the shuffle.  Returns ``order_id, n_payments, first_paid_at,
    last_paid_at, total_paid``.
    """
    valid, _ = parse_order_events(read_table(spark, base, "order_events"))
    paid = valid.where(F.col("status") == "2")
    return paid.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_payments"), F.min("event_time").alias("first_paid_at"),
        F.max("event_time").alias("last_paid_at"), F.sum("price").alias("total_paid")) \
        .where(F.col("n_payments") > 1)


ORDERS_PAID_TWICE_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM order_events),
p AS (
  SELECT order_id, price,
         CASE WHEN regexp_full_match(order_create_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN TRY_CAST(strptime(order_create_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) END AS t
  FROM d WHERE status = '2'
)
SELECT order_id, count(*) AS n_payments, min(t) AS first_paid_at, max(t) AS last_paid_at, sum(price) AS total_paid
FROM p WHERE t IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""


def sensor_session_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, sessions of readings no more than a minute apart, with their number and temperatures.

    ``day`` is the UTC date on which the session starts.
    """
    readings, _ = sensor_readings(read_table(spark, base, "sensor_messages"))
    found = sessions(readings, ["sensor_id"], "event_time", "60 seconds", aggs=[
        F.count(F.lit(1)).alias("n_readings"), F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"), F.avg("temperature").alias("mean_temperature")])
    return found.select(F.to_date("session_start").alias("day"), *found.columns)


SENSOR_SESSIONS_SQL = "WITH " + SENSOR_READINGS_CTE + """,
m AS (
  SELECT *, max(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM sensor_readings
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR event_time > prev + INTERVAL 60 SECOND THEN 1 ELSE 0 END)
            OVER (PARTITION BY sensor_id ORDER BY event_time) AS sid
  FROM m
)
SELECT CAST(min(event_time) AS DATE) AS day, sensor_id, min(event_time) AS session_start,
       max(event_time) + INTERVAL 60 SECOND AS session_end, count(*) AS n_readings,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature, avg(temperature) AS mean_temperature
FROM s GROUP BY sensor_id, sid
"""


def alert_feed(spark: SparkSession, base: str) -> DataFrame:
    """The alerts of all monitors in one table: kind, subject and time, each once."""
    found = {
        "order_timeout": order_payment_timeout(spark, base).where("outcome = 'timeout'").select("order_id", "timeout_at"),
        "overheat": device_overheat_alert(spark, base).select("sensor_mac", "last_time"),
        "temperature_rise": sensor_rising_alert(spark, base).select("sensor_id", "alert_at"),
        "ip_change": login_ip_change_pattern(spark, base).select("username", "later_at"),
    }
    feeds = [alerts.toDF("subject", "alert_at").select(F.lit(kind).alias("kind"), "subject", "alert_at")
             for kind, alerts in found.items()]
    return reduce(DataFrame.unionByName, feeds).distinct()
