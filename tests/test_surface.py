"""Sources, routing, trigger and user-function surface."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from eventlens.operators import firing, routing, udfs
from eventlens.sources.parsing import parse_records
from eventlens.sources.tables import scan_text

from .conftest import at


def test_parse_records_positional(spark):
    # made-up lines, including short and non-numeric ones and a non-ASCII name
    lines = spark.createDataFrame([("1, 小明, 20",), ("2,Bo,x",), ("3",), (None,), ("4, Al , 30, extra",)],
                                  "value string")
    valid, rejects = parse_records(lines, [("id", "string"), ("name", "string"), ("age", "int")])
    assert sorted(tuple(r) for r in valid.collect()) == [("1", "小明", 20), ("4", "Al", 30)]
    assert sorted(r.reason for r in rejects.collect()) == ["age is not int", "null line", "too few fields"]


def test_scan_text(spark):
    folder = tempfile.mkdtemp(prefix="text-")
    with open(os.path.join(folder, "a.txt"), "w") as fh:
        fh.write("hello world\n\nbye\n")
    rows = scan_text(spark, folder).collect()
    assert sorted(r.line for r in rows) == ["", "bye", "hello world"]
    assert all(r.path.endswith("a.txt") for r in rows)


def test_route_tags(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "n int")
    tags = F.array(F.when(F.col("n") % 2 == 0, "even").otherwise("odd"), F.when(F.col("n") > 2, "big"))
    out = routing.route_tags(df, tags, {"even": [F.col("n")], "odd": [F.col("n")], "big": [F.col("n")]})
    assert {k: sorted(r.n for r in v.collect()) for k, v in out.items()} == \
        {"even": [2, 4], "odd": [1, 3], "big": [3, 4]}


def test_closed_windows(spark):
    df = spark.createDataFrame([(at(1),), (at(12),), (at(25),)], "ts timestamp")
    fired = firing.closed_windows(df, [], "ts", "10 seconds", [F.count(F.lit(1)).alias("n")], delay_seconds=3)
    # watermark 22 s: [0,10) and [10,20) have fired, [20,30) has not
    assert fired.count() == 2
    by_clock = firing.closed_windows(df, [], "ts", "10 seconds", [F.count(F.lit(1)).alias("n")], as_of=at(30))
    assert by_clock.count() == 3


def test_udf_filter_and_table_function(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 6)], "n long")
    kept = udfs.udf_filter(df, lambda p: p["n"] > 3, ["n"])
    assert sorted(r.n for r in kept.collect()) == [4, 5]

    class Repeat:
        def eval(self, n: int):
            for i in range(n % 3):
                yield (i,)

    rows = udfs.flat_map_udtf(df, Repeat, "i int", ["n"]).collect()
    assert sorted((r.n, r.i) for r in rows) == [(1, 0), (2, 0), (2, 1), (4, 0), (5, 0), (5, 1)]


def test_keyed_process_and_time_helpers(spark):
    from eventlens.functions.columns import format_time, ingestion_time
    df = spark.createDataFrame([("k", 1, at(1)), ("k", 2, at(2)), ("j", 3, at(3))], "id string, seq long, clock timestamp")

    def stamp(key, rows):
        # emit each row's name-like label with its clock, as a keyed process function would
        return [(key[0], int(s), int(c)) for s, c in zip(rows["seq"], rows["clock"])]

    out = udfs.keyed_process(df, ["id"], ["clock", "seq"], stamp, "id string, seq long, clock_us long")
    assert sorted((r.id, r.seq) for r in out.collect()) == [("j", 3), ("k", 1), ("k", 2)]
    assert df.select(format_time("clock")).first()[0] == "00:00:01"
    folder = tempfile.mkdtemp(prefix="stamp-")
    df.write.parquet(f"{folder}/t")
    stamped = spark.read.parquet(f"{folder}/t").select(ingestion_time(replayable=True).alias("s"))
    again = spark.read.parquet(f"{folder}/t").select(ingestion_time(replayable=True).alias("s"))
    assert sorted(stamped.collect()) == sorted(again.collect())


def test_app_log_parsing_edges(spark):
    from eventlens.sources.parsing import parse_app_logs
    # made-up log lines: valid, number channel, truncated, null, array, nested extra field
    lines = [('{"mid":"a","ch":"appstore"}',), ('{"mid":"b","ch":5}',), ('{"ch":"appstore"',), (None,),
             ('[1]',), ('{"mid":7,"ch":" appstore","x":{"y":1}}',)]
    out = parse_app_logs(spark.createDataFrame(lines, "line string"))
    assert sorted((r.mid, r.ch) for r in out.collect()) == [("7", " appstore"), ("a", "appstore")]


def test_closed_windows_on_empty_input(spark):
    df = spark.createDataFrame([], "ts timestamp")
    assert firing.closed_windows(df, [], "ts", "10 seconds", [F.count(F.lit(1)).alias("n")],
                                 delay_seconds=3).count() == 0


def test_split_sessions_with_null_keys(spark):
    from eventlens.operators import windows
    rows = [(None, at(0)), (None, at(3)), (None, at(20)), ("k", at(0)), ("k", at(30))] * 3
    df = spark.createDataFrame(rows, "id string, ts timestamp")
    aggs = [F.count(F.lit(1)).alias("n")]
    native = windows.sessions(df, ["id"], "ts", "5 seconds", aggs, buckets=1)
    split = windows.sessions(df, ["id"], "ts", "5 seconds", aggs, buckets=3)
    assert sorted(native.collect(), key=repr) == sorted(split.collect(), key=repr)


def test_accumulator_flushes_partials(spark):
    from eventlens.plans.routing import MeanTime
    rows = [(f"k{i % 7}", 0, i) for i in range(200)]
    df = spark.createDataFrame(rows, "id string, w long, time long")
    schema = "id string, w long, n_rows bigint, mean_time double"
    small = udfs.accumulate_windows(df, ["id"], "w", ["time"], MeanTime(), schema, max_partials=2)
    whole = udfs.accumulate_windows(df, ["id"], "w", ["time"], MeanTime(), schema)
    assert sorted(small.collect()) == sorted(whole.collect())
    assert sum(r.n_rows for r in whole.collect()) == 200
