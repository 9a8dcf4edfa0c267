"""Edge cases of parsing, windows, bucketed output and the shared folder."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from eventlens.operators import windows
from eventlens.session import checkpoint_root
from eventlens.sources.parsing import parse_app_logs
from eventlens.sources.sinks import write_bucketed

from .conftest import at


def test_log_lines_hold_one_object_and_nothing_else(spark):
    lines = ['{"ch":"appstore","mid":"1"}', '{"ch":"appstore"} trailing', '{"ch":"appstore"},{"ch":"x"}', '{"ch":"appstore"},5',
             '{"ch":"x","ch":"appstore","mid":"2"}', '{"ch":"appstore"', None, "", "5"]
    rows = parse_app_logs(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert [(r["mid"], r["ch"]) for r in rows] == [("1", "appstore"), ("2", "appstore")]


@pytest.mark.parametrize("gap", ["'1 minute'", "'60 seconds'", "INTERVAL '60' SECOND"])
def test_session_gaps_mean_the_same_in_both_plans(spark, gap):
    df = spark.createDataFrame([("a", at(s)) for s in (0, 59, 200, 205, 400)], "k string, ts timestamp")
    df = df.withColumn("gap", F.expr(gap))
    found = [sorted(tuple(r) for r in windows.sessions(df, ["k"], "ts", F.col("gap"), [F.count("*").alias("n")], buckets=n).collect())
             for n in (1, 3)]
    assert [r[-1] for r in found[0]] == [2, 2, 1] and found[0] == found[1]


def test_count_windows_that_skip_rows(spark):
    df = spark.createDataFrame([("a", i) for i in range(1, 11)], "k string, i int")
    out = windows.count_sliding(df, ["k"], ["i"], 2, 5, [F.sum("i").alias("s")])
    assert {(r["row_no"], r["s"]) for r in out.collect()} == {(5, 9), (10, 19)}


def test_a_large_bucket_is_written_by_several_tasks(spark, tmp_path):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        df = spark.range(0, 200_000, 1, 8).withColumn("bucket", F.col("id") % 2)
        write_bucketed(df, str(tmp_path / "out"), "bucket", 2)
    finally:
        spark.conf.set(size, before)
    assert len(list((tmp_path / "out").rglob("part-*.parquet"))) > 2
    assert spark.read.parquet(str(tmp_path / "out")).distinct().count() == 200_000


def test_a_cluster_needs_a_shared_folder():
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: None), sparkContext=SimpleNamespace(master="spark://host:7077"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)


def test_only_whole_lines_count_as_json(spark):
    # made-up log lines, some with text behind the object
    lines = ['{"ch":"web","os":1}', ' {"ch":"a","ch":"b"}\t', '{"ch":"web"},1] garbage', '{"ch":"web"}} garbage', '{"ch":"web"} x', '{"ch":"web"},"b":2',
             '{"ch":"web"}, 2', '["ch"]', '"ch"', '{"ch":"we', "", None, '{"x":{"ch":"in"}}']
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    found = parse_app_logs(df).select("line", "ch", "os").collect()
    assert {(r.line, r.ch) for r in found} == {(lines[0], "web"), (lines[1], "b")}
