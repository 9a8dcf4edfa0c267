"""Golden and boundary cases for the windowing, state, lateness and trigger operators."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlens.functions.columns import floor_ts
from eventlens.operators import firing, lateness, scan, state, windows

from .conftest import at, epoch


def _keyed(spark, times, clocks=None, names=None, key="k"):
    clocks = clocks if clocks is not None else list(range(len(times)))
    names = names or [f"n{i}" for i in range(len(times))]
    rows = [(i + 1, key, names[i], epoch(t), at(c)) for i, (t, c) in enumerate(zip(times, clocks))]
    return spark.createDataFrame(rows, "seq long, id string, name string, time long, clock timestamp")


def test_count_window_pairs(spark):
    df = _keyed(spark, [5, 3, 4, 6, 1])
    out = windows.count_tumbling(df, ["id"], ["clock", "seq"], 2,
                                 [F.min(F.col("time") - epoch(0)).alias("m")], buckets=2)
    assert sorted(r.m for r in out.collect()) == [3, 4]


def test_count_window_sliding(spark):
    df = _keyed(spark, [1, 2, 3, 4, 5, 6, 7])
    out = windows.count_sliding(df, ["id"], ["clock", "seq"], 4, 2,
                                [F.min(F.col("time") - epoch(0)).alias("m")], buckets=3)
    assert [r.m for r in out.orderBy("row_no").collect()] == [1, 1, 3]


def test_session_gap_touching_spans_merge(spark):
    df = _keyed(spark, [0, 5, 11])
    out = windows.sessions(df, ["id"], F.timestamp_seconds("time"), "5 seconds",
                           [F.count(F.lit(1)).alias("n")])
    got = sorted((int(r.s), int(r.e)) for r in out.select(
        (F.unix_timestamp("session_start") - epoch(0)).alias("s"),
        (F.unix_timestamp("session_end") - epoch(0)).alias("e")).collect())
    assert got == [(0, 10), (11, 16)]


def test_session_dynamic_gap(spark):
    # gaps 5, 3, 3, 3 at times 0, 1, 5, 9: ids below '2' take 5 s, others 3 s
    rows = [(1, "1", 0), (2, "2", 1), (3, "3", 5), (4, "4", 9)]
    df = spark.createDataFrame([(s, "k", i, epoch(t)) for s, i, t in rows], "seq long, id string, g string, time long")
    gap = F.when(F.col("g") >= "2", "3 seconds").otherwise("5 seconds")
    out = windows.sessions(df, ["id"], F.timestamp_seconds("time"), gap, [F.count(F.lit(1)).alias("n")])
    got = sorted((int(r.s), int(r.e)) for r in out.select(
        (F.unix_timestamp("session_start") - epoch(0)).alias("s"),
        (F.unix_timestamp("session_end") - epoch(0)).alias("e")).collect())
    assert got == [(0, 8), (9, 12)]


def test_latest_value_tie_rules(spark):
    df = _keyed(spark, [10, 10], names=["p", "q"])
    earlier = state.held_value(df, ["id"], ["clock", "seq"],
                               [F.col("time"), -F.unix_micros("clock"), -F.col("seq")], F.col("name"), "h", buckets=2)
    later = state.held_value(df, ["id"], ["clock", "seq"],
                             [F.col("time"), F.col("clock"), F.col("seq")], F.col("name"), "h", buckets=2)
    assert [r.h for r in earlier.orderBy("seq").collect()] == ["p", "p"]
    assert [r.h for r in later.orderBy("seq").collect()] == ["p", "q"]


def test_ttl_history_resets_after_idle_gap(spark):
    df = _keyed(spark, [0, 0, 0, 0], clocks=[0, 8, 16, 26])
    out = state.ttl_history(df, ["id"], ["clock", "seq"], "clock", 10, F.col("seq"), buckets=2)
    got = [(r.history_size, r.history_first) for r in out.orderBy("seq").collect()]
    assert got == [(1, 1), (2, 1), (3, 1), (1, 4)]


def test_last_two_and_general_n(spark):
    df = _keyed(spark, [0, 1, 2, 3])
    two = state.last_n(df, ["id"], ["clock", "seq"], F.col("seq"), 2, "l", buckets=2)
    assert [r.l for r in two.orderBy("seq").collect()] == [[1], [1, 2], [2, 3], [3, 4]]
    three = state.last_n(df, ["id"], ["clock", "seq"], F.col("seq"), 3, "l", buckets=2)
    assert [r.l for r in three.orderBy("seq").collect()] == [[1], [1, 2], [1, 2, 3], [2, 3, 4]]


def test_allowed_lateness_example(spark):
    df = _keyed(spark, [1, 13, 2, 18, 3])
    out = lateness.allowed_lateness(df, ["id"], ["clock", "seq"], (F.col("time") - epoch(0)) * 1_000_000,
                                    10, 3, 5, [F.col("time"), F.col("clock"), F.col("seq")],
                                    ["seq", "time"], buckets=2)
    got = sorted((r.label, r.trigger_seq, r.seq) for r in out.collect())
    # [0,10) fires with {1}, then {1, 2} (latest is row 3); row 5 (time 3) is too late
    assert ("on_time", None, 1) in got and ("late", 3, 3) in got and ("too_late", 5, 5) in got
    assert ("on_time", None, 4) in got and len(got) == 4


def test_lateness_profile_counts(spark):
    df = _keyed(spark, [10, 20, 18, 5, 30])
    out = lateness.lateness_profile(df, ["clock", "seq"], F.col("time") * 1_000_000, [1, 3, 60], buckets=2)
    got = {r.delay_seconds: (r.n_rows, r.n_behind, r.max_lag_seconds) for r in out.collect()}
    assert got == {1: (5, 2, 15), 3: (5, 1, 15), 60: (5, 0, 15)}


def test_fire_every_second_row(spark):
    df = _keyed(spark, [5, 4, 3, 2, 1])
    out = firing.every_n(df, ["id"], ["clock", "seq"], 2, [scan.smallest("m", F.col("time"))], buckets=2)
    assert [r.rows_so_far for r in out.orderBy("rows_so_far").collect()] == [2, 4]


def test_delta_trigger(spark):
    df = _keyed(spark, [0, 10, 11, 21, 22]).withColumn("w", floor_ts("clock", 600))
    out = firing.delta_firings(df, ["id"], ["clock", "seq"], "w", "time", 10, ["seq", "time"])
    got = [(r.fire_seq, r.n_rows, r.time - epoch(0)) for r in out.orderBy("fire_seq").collect()]
    assert got == [(3, 3, 11), (5, 5, 22)]


def test_count_or_timeout_trigger(spark):
    df = _keyed(spark, [0] * 8, clocks=[0, 1, 2, 3, 4, 6, 7, 20]).withColumn("w", floor_ts("clock", 600))
    out = firing.count_or_timeout_firings(df, ["id"], ["clock", "seq"], "w", 600, 5, 5.0, "clock", "time", ["seq"])
    got = [(int(r.f), r.n_rows) for r in out.select(
        (F.unix_timestamp("fired_at") - int(at(0).timestamp())).alias("f"), "n_rows").orderBy("f").collect()]
    assert got == [(4, 5), (11, 2), (25, 1)]


def test_evictors(spark):
    df = _keyed(spark, [1, 2, 3, 5]).withColumn("w", F.lit(0))
    kept = firing.evict_older_than(df, ["id"], "w", "time", 3)
    assert sorted(r.time - epoch(0) for r in kept.collect()) == [3, 5]
    df2 = _keyed(spark, [0, 30, 1, 10]).withColumn("w", F.lit(0))
    kept2 = firing.evict_delta(df2, ["id"], "w", ["clock", "seq"], "time", 10)
    assert sorted(r.time - epoch(0) for r in kept2.collect()) == [1, 10, 30]
    df3 = _keyed(spark, list(range(12))).withColumn("w", F.lit(0))
    kept3 = firing.evict_keep_last(df3, ["id"], "w", ["clock", "seq"], 10)
    assert sorted(r.seq for r in kept3.collect()) == list(range(3, 13))


def test_periodic_ticks(spark):
    df = _keyed(spark, [3, 12, 15])
    out = firing.periodic(df, ["id"], F.col("time") * 1_000_000, 600, 10,
                          [F.col("time"), F.col("seq")], {"seq": F.col("seq")})
    rows = out.select(((F.unix_timestamp("tick") - F.unix_timestamp("window_start"))).alias("t"),
                      (F.unix_timestamp("window_start")).alias("ws"), "n_rows", "seq").orderBy("t").collect()
    ws = rows[0].ws
    first_tick = ((epoch(3) // 10) + 1) * 10 - ws
    assert rows[0].t == first_tick and rows[-1].t == 600
    assert rows[0].n_rows == 1 and rows[-1].n_rows == 3 and rows[-1].seq == 3


def test_sessions_split_plan_equals_native(spark, data_dir):
    import os
    ke = spark.read.parquet(os.path.join(data_dir, "sf0.01", "keyed_events.parquet"))
    gap = F.when(F.col("id") >= "2", "3 seconds").otherwise("5 seconds")
    aggs = [F.count(F.lit(1)).alias("n"), F.min("seq").alias("first")]
    for g in ("5 seconds", gap):
        native = windows.sessions(ke, ["id"], F.timestamp_seconds("time"), g, aggs, buckets=1)
        split = windows.sessions(ke, ["id"], F.timestamp_seconds("time"), g, aggs, buckets=4)
        assert sorted(native.collect()) == sorted(split.collect())


def test_allowed_lateness_reads_its_rows_once(spark):
    df = spark.range(4).selectExpr("id AS seq", "'a' AS id", "id AS clock", "id AS time")
    out = lateness.allowed_lateness(df, ["id"], ["clock", "seq"], F.col("time") * 1_000_000, 10, 3, 5,
                                    [F.col("time"), F.col("clock"), F.col("seq")], ["seq", "time"], buckets=1)
    assert out._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1
