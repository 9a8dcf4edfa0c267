"""Properties: scan results do not depend on how rows are split into ranges,
and small recorded examples."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlens.operators import scan
from eventlens.plans.text import word_counts

from .conftest import at

ROWS = st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
                          st.one_of(st.none(), st.integers(-3, 3)),
                          st.integers(0, 20)), min_size=0, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, buckets=st.integers(1, 6))
def test_scan_independent_of_ranges(spark, rows, buckets):
    df = spark.createDataFrame([(i, k, v, at(t)) for i, (k, v, t) in enumerate(rows)],
                               "seq long, k string, v int, ts timestamp")
    got = scan.running(df, ["k"], ["ts", "seq"], [scan.total("s", F.col("v")), scan.count("n")],
                       buckets=buckets).select("seq", "s", "n")
    w = Window.partitionBy("k").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("seq", F.sum("v").over(w).alias("s"), F.count(F.lit(1)).over(w).alias("n"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_running_word_count_golden(spark):
    # four lines of "hello <distinct name>": running counts of hello are 1, 2, 3, 4
    lines = spark.createDataFrame([("p", i, f"hello n{i}") for i in range(4)], "path string, line_no long, line string")
    from eventlens.plans.text import token_occurrences
    occ = token_occurrences(lines, ["path", "line_no"])
    run = scan.running(occ, ["word"], ["path", "line_no", "position"], [scan.count("c")], buckets=3)
    assert sorted(r.c for r in run.where("word = 'hello'").collect()) == [1, 2, 3, 4]
    assert {r.word: r["count"] for r in word_counts(lines).collect()}["hello"] == 4


def test_global_count_golden(spark):
    # tokens 1 to 7, one each; fire every third row over all keys: (first '1', 3) and ('1', 6)
    df = spark.createDataFrame([(i, str(i), 1, at(i)) for i in range(1, 8)], "seq long, name string, c int, ts timestamp")
    run = scan.running(df, [], ["ts", "seq"], [scan.count("n"), scan.total("s", F.col("c")),
                                              scan.earliest_by("f", [F.col("ts"), F.col("seq")], F.col("name"))],
                       buckets=2)
    fired = sorted((r.f.v, r.s) for r in run.where("n % 3 = 0").collect())
    assert fired == [("1", 3), ("1", 6)]


def test_window_min_golden(spark):
    # one window: class 1 ages 12 to 15, class 2 ages 11 and 15
    from eventlens.operators.windows import time_windows
    rows = [("1", a, at(1)) for a in (12, 13, 14, 15)] + [("2", 11, at(2)), ("2", 15, at(3))]
    df = spark.createDataFrame(rows, "class_id string, age int, clock timestamp")
    out = time_windows(df, ["class_id"], "clock", "10 seconds", aggs=[F.min("age").alias("m")])
    assert sorted((r.class_id, r.m) for r in out.collect()) == [("1", 12), ("2", 11)]
