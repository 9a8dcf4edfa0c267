"""Each job equals its reference SQL (run in DuckDB) on the sf0.001 tables,
and the sequential jobs equal plain-Python versions."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from eventlens.plans import firing, lateness, monitors, routing, text

TABLES = ["keyed_events", "member_records", "device_readings", "order_events", "login_events",
          "sensor_messages", "students", "class_updates", "text_lines", "app_logs"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def duck(small):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(small, t + '.parquet')}')")
    return con


# ---------------------------------------------------------------- sequential jobs, plain Python


def _keyed(spark, small):
    rows = spark.read.parquet(os.path.join(small, "keyed_events.parquet")) \
        .select("seq", "id", "name", "time", F.unix_micros("clock").alias("c")).collect()
    return sorted(rows, key=lambda r: (r.c, r.seq))


def test_fire_on_delta_brute_force(spark, small):
    groups = {}
    for r in _keyed(spark, small):
        groups.setdefault((r.id, r.time - r.time % 600), []).append(r)
    want = []
    for rows in groups.values():
        anchor = rows[0].time
        for i in range(1, len(rows)):
            if rows[i].time - anchor > 10:
                anchor = rows[i].time
                covered = rows[:i + 1]
                best = max(range(len(covered)), key=lambda j: (covered[j].time, j))
                want.append((rows[i].seq, i + 1, covered[best].seq))
    got = [(r.fire_seq, r.n_rows, r.seq) for r in firing.fire_on_delta(spark, small).collect()]
    assert sorted(got) == sorted(want)


def test_fire_count_or_timeout_brute_force(spark, small):
    groups = {}
    for r in _keyed(spark, small):
        groups.setdefault((r.id, r.c - r.c % 600_000_000), []).append(r)
    want = []
    for (k, ws), rows in groups.items():
        pane = []
        for r in rows:
            if pane and pane[0].c + 5_000_000 <= r.c:
                want.append((k, pane[0].c + 5_000_000, len(pane)))
                pane = []
            pane.append(r)
            if len(pane) == 5:
                want.append((k, r.c, 5))
                pane = []
        if pane and pane[0].c + 5_000_000 < ws + 600_000_000:
            want.append((k, pane[0].c + 5_000_000, len(pane)))
    out = firing.fire_count_or_timeout(spark, small).select("id", F.unix_micros("fired_at").alias("f"), "n_rows")
    assert sorted(tuple(r) for r in out.collect()) == sorted(want)


def test_sensor_rising_alert_brute_force(spark, small):
    readings = monitors.sensor_message_ingest(spark, small).select(
        "sensor_id", F.unix_micros("received_at").alias("c"), "partition_id", "message_offset", "temperature").collect()
    by_sensor = {}
    for r in sorted(readings, key=lambda r: (r.c, r.partition_id, r.message_offset)):
        by_sensor.setdefault(r.sensor_id, []).append(r)
    want = []
    for sid, rows in by_sensor.items():
        armed, prev = None, None
        for r in rows:
            if armed is not None and armed <= r.c:
                want.append((sid, armed))
                armed = None
            if prev is None or r.temperature < prev:
                armed = None
            elif r.temperature > prev and armed is None:
                armed = r.c + 10_000_000
            prev = r.temperature
        if armed is not None:
            want.append((sid, armed))
    got = monitors.sensor_rising_alert(spark, small).select("sensor_id", F.unix_micros("alert_at")).collect()
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_layout_laws(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    n = spark.read.parquet(os.path.join(base, "keyed_events.parquet")).count()
    by_key = routing.layout_by_key(spark, base)
    assert by_key.count() == n
    assert by_key.groupBy("id").agg(F.countDistinct("bucket").alias("b")).where("b > 1").count() == 0
    rebalanced = routing.layout_rebalance(spark, base).groupBy("bucket").count().collect()
    sizes = [r["count"] for r in rebalanced]
    assert sum(sizes) == n and max(sizes) - min(sizes) <= 1
    rnd = routing.layout_random(spark, base)
    again = routing.layout_random(spark, base)
    assert rnd.join(again.withColumnRenamed("bucket", "b2"), "seq").where("bucket <> b2").count() == 0
    assert rnd.select(F.min("bucket"), F.max("bucket")).first() == (0, 63)


def test_line_documents(spark, small):
    docs = text.line_length_index(spark, small).collect()
    lines = {(r.path, r.line_no): r.line for r in
             spark.read.parquet(os.path.join(small, "text_lines.parquet")).collect()}
    import json
    assert len(docs) == len(lines)
    for d in docs:
        assert json.loads(d.document) == {str(len(lines[(d.path, d.line_no)])): lines[(d.path, d.line_no)]}
    assert len({d.doc_id for d in docs}) == len(docs)


def test_ingestion_stamp_laws(spark, small):
    import time
    start = time.time()
    out = lateness.ingestion_stamp(spark, small).select(F.unix_micros("ingested_at").alias("t")).distinct().collect()
    assert len(out) == 1 and out[0].t >= int(start * 1e6) - 1_000_000


def test_sequential_jobs_across_tiny_batches(spark, small):
    """Groups that straddle many Arrow batches give the same results."""
    jobs = [firing.fire_on_delta, firing.fire_count_or_timeout, monitors.sensor_rising_alert,
            routing.user_reduce_accumulate]
    want = [sorted(tuple(r) for r in j(spark, small).collect()) for j in jobs]
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = [sorted(tuple(r) for r in j(spark, small).collect()) for j in jobs]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert got == want


def test_alert_feed_holds_each_alert_once(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    expected = {("order_timeout", r.order_id, r.timeout_at)
                for r in monitors.order_payment_timeout(spark, base).collect() if r.outcome == "timeout"}
    expected |= {("overheat", r.sensor_mac, r.last_time) for r in monitors.device_overheat_alert(spark, base).collect()}
    expected |= {("temperature_rise", r.sensor_id, r.alert_at) for r in monitors.sensor_rising_alert(spark, base).collect()}
    expected |= {("ip_change", r.username, r.later_at) for r in monitors.login_ip_change_pattern(spark, base).collect()}
    rows = [tuple(r) for r in monitors.alert_feed(spark, base).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected
