"""The split (multi-range) scan must equal the plain keyed window exactly."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlens.operators import scan

from .conftest import at


def _rows(n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # key 'hot' holds about a third of all rows; some keys and values are null
        key = "hot" if rnd.random() < 0.34 else rnd.choice(["a", "b", "c", None])
        val = None if rnd.random() < 0.1 else rnd.randint(-5, 50)
        rows.append((i, key, val, at(rnd.randint(0, 300))))
    return rows


def test_split_scan_equals_window(spark):
    df = spark.createDataFrame(_rows(), "seq long, k string, v int, ts timestamp")
    aggs = [scan.count("n"), scan.count("nv", F.col("v")), scan.total("s", F.col("v")),
            scan.smallest("mn", F.col("v")), scan.largest("mx_prior", F.col("v"), inclusive=False),
            scan.latest_by("lt", [F.col("v"), F.col("seq")], F.col("seq")),
            scan.previous("prev", ["ts", "seq"], F.col("v"))]
    order = ["ts", "seq"]
    for buckets in (1, 3, 7):
        got = scan.running(df, ["k"], order, aggs, buckets=buckets) \
            .select("seq", "n", "nv", "s", "mn", "mx_prior", F.col("lt.v").alias("lt"),
                    F.col("prev").isNull().alias("first"), F.col("prev.v.x").alias("prev_v"))
        w = Window.partitionBy("k").orderBy(*order)
        inc = w.rowsBetween(Window.unboundedPreceding, 0)
        exc = w.rowsBetween(Window.unboundedPreceding, -1)
        want = df.select("seq", F.count(F.lit(1)).over(inc).alias("n"), F.count("v").over(inc).alias("nv"),
                         F.sum("v").over(inc).alias("s"), F.min("v").over(inc).alias("mn"),
                         F.max("v").over(exc).alias("mx_prior"),
                         F.max_by("seq", F.struct("v", "seq")).over(inc).alias("lt"),
                         (F.row_number().over(w) == 1).alias("first"), F.lag("v").over(w).alias("prev_v"))
        assert sorted(got.collect()) == sorted(want.collect()), f"buckets={buckets}"


def test_global_scan_split(spark):
    df = spark.createDataFrame(_rows(), "seq long, k string, v int, ts timestamp")
    got = scan.running(df, [], ["ts", "seq"], [scan.largest("m", F.col("v"), inclusive=False)], buckets=5)
    w = Window.orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("seq", F.max("v").over(w).alias("m"))
    assert sorted(got.select("seq", "m").collect()) == sorted(want.collect())


def test_string_order_split(spark):
    rows = [(f"p{i % 3}", i // 3, "w" if i % 2 else "x") for i in range(60)]
    df = spark.createDataFrame(rows, "path string, line_no long, word string")
    got = scan.running(df, ["word"], ["path", "line_no"], [scan.count("c")], buckets=4)
    w = Window.partitionBy("word").orderBy("path", "line_no")
    want = df.select("path", "line_no", "word", F.count(F.lit(1)).over(w).alias("c"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_empty_input(spark):
    df = spark.createDataFrame([], "seq long, k string, ts timestamp")
    assert scan.running(df, ["k"], ["ts", "seq"], [scan.count("n")], buckets=4).count() == 0
