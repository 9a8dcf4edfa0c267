"""Boundary cases for joins, monitors, timers, routing, text and connectors."""

from __future__ import annotations

import glob
import os
import random
import tempfile

from pyspark.sql import functions as F

from eventlens.functions.columns import split_on_space
from eventlens.operators import joins, monitors, routing, timers, udfs
from eventlens.plans.routing import ScaleAge
from eventlens.plans.text import long_a_word_counts, token_occurrences, word_counts
from eventlens.sources import connectors
from eventlens.operators import scan

from .conftest import at, epoch


def test_interval_join_bounds_inclusive(spark):
    left = spark.createDataFrame([(1, "k", 1000)], "seq long, k string, t long")
    right = spark.createDataFrame([(i, "k", t) for i, t in enumerate([399, 400, 1000, 1001])],
                                  "seq long, k string, t long")
    out = joins.interval_join(left, right, ["k"], F.col("t") * 1_000_000, F.col("t") * 1_000_000, -600, 0)
    assert sorted(r.r_t for r in out.collect()) == [400, 1000]


def test_enrich_latest_keeps_misses(spark):
    facts = spark.createDataFrame([(1, "a"), (2, "zz"), (3, None)], "seq long, cid string")
    log = spark.createDataFrame([(1, "a", "old", at(0)), (2, "a", "new", at(1))],
                                "seq long, id string, name string, clock timestamp")
    out = joins.enrich_latest(facts, "cid", log, "id", ["clock", "seq"], {"cname": "name"})
    assert sorted((r.seq, r.cname) for r in out.collect()) == [(1, "new"), (2, None), (3, None)]


def test_asof_enrich(spark):
    # fact, dimension x, fact, dimension y, fact
    facts = spark.createDataFrame([(1, "c", at(0)), (3, "c", at(2)), (5, "c", at(4)), (6, None, at(5))],
                                  "seq long, cid string, clock timestamp")
    log = spark.createDataFrame([(2, "c", "x", at(1)), (4, "c", "y", at(3))],
                                "seq long, id string, name string, clock timestamp")
    fo = [F.col("clock"), F.lit(1), F.col("seq")]
    lo = [F.col("clock"), F.lit(0), F.col("seq")]
    for buckets in (None, 2):
        out = joins.asof_enrich(facts, "cid", fo, log, "id", lo, F.col("name"), "cname", buckets=buckets)
        assert sorted((r.seq, r.cname) for r in out.collect()) == [(1, None), (3, "x"), (5, "y"), (6, None)]


def test_asof_enrich_with_thousands_of_changes(spark):
    log = spark.range(5000).selectExpr("id * 2 AS at", "'c' AS id", "CAST(id AS string) AS name")
    facts = spark.range(5000).selectExpr("id * 2 + 1 AS at", "'c' AS cid")
    out = joins.asof_enrich(facts, "cid", [F.col("at")], log, "id", [F.col("at")], F.col("name"), "cname")
    assert out.where("cname = CAST((at - 1) / 2 AS long)").count() == 5000


def test_order_timeouts(spark):
    # created at 0; paid at 899, at 900, or never
    rows = [("o1", "1", at(0), 1.0, at(0)), ("o1", "2", at(899), 2.0, at(899)),
            ("o2", "1", at(0), 3.0, at(0)), ("o2", "2", at(900), 4.0, at(900)),
            ("o3", "1", at(0), 5.0, at(0))]
    df = spark.createDataFrame(rows, "order_id string, status string, event_time timestamp, price double, "
                                     "received_at timestamp")
    out = monitors.order_timeouts(df, "order_id", "event_time", F.col("status") == "1", F.col("status") == "2",
                                  900, ["received_at"], ["status", "price"])
    got = {r.order_id: (r.outcome, r.price, r.timeout_at is not None) for r in out.collect()}
    assert got == {"o1": ("paid", 2.0, False), "o2": ("timeout", 3.0, True), "o3": ("timeout", 5.0, True)}


def test_order_timeouts_across_pieces_of_time(spark):
    draw = random.Random(4)
    clock, rows = 0, []
    for i in range(400):
        clock += draw.choice([0, 1, 300, 899, 900, 901])
        rows.append((draw.choice(["a", "b", None]), draw.choice("123"), at(clock), float(i)))
    rows.append(("c", "1", None, 0.5))
    df = spark.createDataFrame(rows, "order_id string, status string, event_time timestamp, price double")
    want = []
    for order, status, time, price in rows:
        if status == "1":
            paid = [(r[2], r[3]) for r in rows if time and r[2] and r[0] == order and r[1] == "2" and 0 <= (r[2] - time).total_seconds() < 900]
            want.append((order, price, "paid", min(paid)[1]) if paid else (order, price, "timeout", price))
    match = lambda **more: monitors.order_timeouts(df, "order_id", "event_time", F.col("status") == "1", F.col("status") == "2", 900,
                                                   ["price"], ["price"], **more)
    as_set = lambda found: sorted(((r.order_id, r.created_at and r.created_at.timestamp(), r.outcome, r.price) for r in found.collect()), key=str)
    times = {price: time and time.timestamp() for _, _, time, price in rows}
    for more in ({}, {"buckets": 3}):
        assert as_set(match(**more)) == sorted(((o, times[c], out, p) for o, c, out, p in want), key=str)
    spark.sparkContext.setJobGroup("order-plan", "")
    match()
    assert list(spark.sparkContext.statusTracker().getJobIdsForGroup("order-plan")) == []  # the rows aren't worked out to plan the scan


def test_hot_runs(spark):
    temps = [41, 30, 42, 43, 44]
    rows = [("s", f"t{i * 10}", at(i * 10), temps[i], at(i * 10)) for i in range(5)]
    df = spark.createDataFrame(rows, "sensor string, txt string, ts timestamp, temp int, recv timestamp")
    out = monitors.hot_runs(df, "sensor", ["ts", "recv"], "ts", F.col("temp") >= 40, 3, 180,
                            F.col("txt"), F.col("temp").cast("string"), {"last": F.col("temp")})
    got = sorted(tuple(sorted(r.readings.values())) for r in out.collect())
    assert got == [("41", "42", "43"), ("41", "42", "43", "44"), ("42", "43", "44")]


def test_login_monitors(spark):
    rows = [("u", "x", "/1", at(1)), ("u", "x", "/2", at(2)), ("u", "y", "/3", at(3))]
    df = spark.createDataFrame(rows, "user string, ip string, url string, at timestamp")
    pairs = monitors.first_change_within(df, "user", "at", "ip", ["at", "ip", "url"], ["url"], 120)
    assert sorted((r.earlier_url, r.later_url) for r in pairs.collect()) == [("/1", "/3"), ("/2", "/3")]
    state = monitors.address_runs(df, "user", ["at", "ip", "url"], "ip", ["url"], buckets=2)
    got = sorted((r.url, r.changed, r.stored_url) for r in state.collect())
    assert got == [("/1", False, None), ("/2", False, None), ("/3", True, "/1")]


def test_first_address_change_in_one_shuffle(spark):
    draw = random.Random(3)
    clock, rows = 0, []
    for i in range(400):
        clock += draw.choice([0, 0, 1, 30, 119, 120])
        rows.append((draw.choice(["u", "v", None]), draw.choice("xyz"), f"/{i:03d}", at(clock) if i % 50 else None))
    df = spark.createDataFrame(rows, "user string, ip string, url string, at timestamp")
    want = []
    for user, ip, url, time in rows:
        later = [r for r in rows if user and time and r[0] == user and r[3] and r[3] > time and r[1] != ip]
        first = min(later, key=lambda r: (r[3], r[1], r[2]), default=None)
        if first and (first[3] - time).total_seconds() < 120:
            want.append((user, url, first[2]))
    for buckets in (None, 3):
        pairs = monitors.first_change_within(df, "user", "at", "ip", ["at", "ip", "url"], ["url"], 120, buckets)
        assert sorted(map(tuple, pairs.collect())) == sorted(want) != []
    pairs = monitors.first_change_within(df, "user", "at", "ip", ["at", "ip", "url"], ["url"], 120)
    assert pairs._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
    assert pairs._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_rising_alert(spark):
    # (clock, value): (0, 40), (1, 41), (5, 41), (12, 42), (13, 39) -> one alert at 11
    rows = [(i, "s", at(c), float(v)) for i, (c, v) in enumerate([(0, 40), (1, 41), (5, 41), (12, 42), (13, 39)])]
    df = spark.createDataFrame(rows, "seq long, sid string, clock timestamp, v double")
    out = timers.rising_alerts(df, "sid", ["clock", "seq"], "clock", "v", 10.0, buckets=2)
    got = [int(r.t) for r in out.select((F.unix_timestamp("alert_at") - int(at(0).timestamp())).alias("t")).collect()]
    assert got == [11]


def test_only_readings_that_follow_in_a_run_are_walked(spark, monkeypatch):
    walked, chunks = [], timers.sequential.ordered_chunks
    monkeypatch.setattr(timers.sequential, "ordered_chunks", lambda df, *args: walked.append(df) or chunks(df, *args))
    values = {"s": [5, 4, 3, 3, 4, None, 2, 1, 2], "t": [1], None: [1, 2]}
    rows = [(i, sensor, at(4 * i), v and float(v)) for sensor, own in values.items() for i, v in enumerate(own)]
    df = spark.createDataFrame(rows, "seq long, sid string, clock timestamp, v double")
    out = timers.rising_alerts(df, "sid", ["clock", "seq"], "clock", "v", 10.0)
    got = [(r.sid, r.t) for r in out.select("sid", (F.unix_timestamp("alert_at") - epoch(0)).alias("t")).collect()]
    assert sorted(got, key=str) == [("s", 26), ("s", 42), (None, 14)]
    assert sorted(walked[0].select("_cu").collect()) == [(int(at(4 * i).timestamp() * 1e6),) for i in (1, 3, 4, 5, 6, 8)]


def test_delayed_followups(spark):
    rows = [(1, "7", "a", at(0.0004)), (2, "7", "b", at(0.0009)), (3, "1", "c", at(1))]
    df = spark.createDataFrame(rows, "seq long, id string, name string, clock timestamp")
    out = timers.delayed_followups(df, "id", "clock", F.col("id") == "7", 10, {"seq": F.col("seq")})
    kinds = sorted(r.kind for r in out.collect())
    assert kinds == ["row", "row", "row", "timer"]   # both rows truncate to the same millisecond


def test_route_and_layout(spark):
    df = spark.createDataFrame([(i, str(i), i) for i in range(1, 5)] + [(5, "5", None)],
                               "seq long, id string, age int")
    branches = routing.route(df, F.when(F.col("age") % 2 == 0, "even").when(F.col("age").isNotNull(), "odd"),
                             {"even": [F.col("age")], "odd": [F.concat(F.lit("odd-"), F.col("age")).alias("l")]})
    assert sorted(r.age for r in branches["even"].collect()) == [2, 4]
    assert sorted(r.l for r in branches["odd"].collect()) == ["odd-1", "odd-3"]
    parity = df.select("seq", routing.bucket_whole_number_mod("id", 2).alias("b"))
    assert {r.seq: r.b for r in parity.collect()} == {1: 1, 2: 0, 3: 1, 4: 0, 5: 1}
    rr = routing.bucket_round_robin(spark.range(0, 1000).withColumnRenamed("id", "seq")
                                    .withColumn("k", F.lit("hot")), ["seq"], 64, buckets=4)
    sizes = [r["count"] for r in rr.groupBy("bucket").count().collect()]
    assert len(sizes) == 64 and max(sizes) - min(sizes) <= 1


def test_custom_parity_rejects_non_numbers(spark):
    import pytest
    df = spark.createDataFrame([("x1",)], "id string")
    with pytest.raises(Exception):
        df.select(routing.bucket_whole_number_mod("id", 2)).collect()


def test_rich_map_setup_per_task(spark):
    df = spark.createDataFrame([(i, i) for i in range(1, 6)], "seq long, age int")
    out = udfs.rich_map(df, ScaleAge(5), "seq bigint, scaled_age bigint")
    assert sorted(r.scaled_age for r in out.collect()) == [5, 10, 15, 20, 25]


def test_word_counts(spark):
    # four lines of "hello <distinct name>"
    lines = spark.createDataFrame([("hello Ann",), ("hello Bob",), ("Hello Cyd",), ("hello  Dee",)], "line string")
    got = {r.word: r["count"] for r in word_counts(lines).collect()}
    assert got == {"hello": 4, "ann": 1, "bob": 1, "cyd": 1, "dee": 1}
    occ = token_occurrences(lines.withColumn("path", F.lit("p")).withColumn("line_no", F.monotonically_increasing_id()),
                            ["path", "line_no"])
    run = scan.running(occ, ["word"], ["path", "line_no", "position"], [scan.count("c")], buckets=2)
    assert sorted(r.c for r in run.where(F.col("word") == "hello").collect()) == [1, 2, 3]
    longs = long_a_word_counts(spark.createDataFrame([("banana Banana bandana Ábcdéf",)], "line string"))
    assert {r.words: r["count"] for r in longs.collect()} == {"banana": 1, "Banana": 1, "bandana": 1}
    assert spark.range(1).select(F.size(split_on_space(F.lit("a  b ")))).first()[0] == 4


def test_connector_payloads(spark):
    lines = spark.createDataFrame([("p", 1, "abc"), ("p", 2, ""), ("p", 3, "xy")], "path string, line_no long, line string")
    docs = connectors.index_documents(lines, ["path", "line_no"], F.length("line").cast("string"), F.col("line"))
    got = {r.line_no: r.document for r in docs.collect()}
    assert got == {1: '{"3":"abc"}', 2: '{"0":""}', 3: '{"2":"xy"}'}
    again = connectors.index_documents(lines, ["path", "line_no"], F.length("line").cast("string"), F.col("line"))
    assert sorted(r.doc_id for r in docs.collect()) == sorted(r.doc_id for r in again.collect())
    folder = tempfile.mkdtemp(prefix="bulk-")
    connectors.send_to_index(docs, "data_length", connectors.FileTransport(folder))
    body = "".join(open(p).read() for p in glob.glob(os.path.join(folder, "*.txt")))
    assert body.count('"_index":"data_length"') == 3
    h = connectors.hash_last_writes(lines.union(spark.createDataFrame([("q", 1, "zzz")], lines.schema)),
                                    F.length("line"), F.col("line"), ["path", "line_no"])
    assert {r.field: r.value for r in h.collect()} == {3: "zzz", 0: "", 2: "xy"}
    connectors.send_to_hash(h, "data_length", connectors.FileTransport(folder))
    cmds = "".join(open(p, newline="").read() for p in glob.glob(os.path.join(folder, "hset-*.txt")))
    assert cmds.count("HSET") == 3 and "$3\r\nzzz\r\n" in cmds


def test_upsert_table_idempotent(spark):
    root = tempfile.mkdtemp(prefix="upsert-")
    path = os.path.join(root, "counts")
    first = spark.createDataFrame([("apple", 1), ("pear", 2)], "words string, count int")
    connectors.upsert_table(first, path, "words")
    second = spark.createDataFrame([("pear", 5), ("plum", 1)], "words string, count int")
    connectors.upsert_table(second, path, "words")
    connectors.upsert_table(second, path, "words")
    got = {r.words: r["count"] for r in connectors.read_upsert_table(spark, path).collect()}
    assert got == {"apple": 1, "pear": 5, "plum": 1}


def test_epoch_helper():
    assert epoch(0) % 86400 == 0
