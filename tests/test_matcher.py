"""The general matcher agrees with the native pattern plans on real rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from eventlens.operators import patterns
from eventlens.operators.matcher import Pattern, match

KEY, ORDER = "feed", ["clock", "seq"]


def _a():
    return F.col("age") == 20


def _b():
    return F.col("class_id") == "2"


@pytest.fixture(scope="module")
def members(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.01", "member_records.parquet")).cache()


def _general(df, pattern):
    return sorted((r.start_seq, r.end_seq, r.n_rows) for r in match(df, KEY, ORDER, "clock", pattern)
                  .where("status = 'match'").collect())


def _loop_rows(out):
    return sorted((r.a_seqs[0] if r.a_seqs else r.b_seq, r.b_seq, r.n_a + 1) for r in out.collect())


def test_pairs(members):
    nxt = sorted((r.a_seq, r.b_seq, 2) for r in patterns.next_pairs(members, KEY, ORDER, _a(), _b()).collect())
    assert _general(members, Pattern.begin("a", _a()).next("b", _b())) == nxt
    fb = sorted((r.a_seq, r.b_seq, 2) for r in patterns.followed_by(members, KEY, ORDER, _a(), _b()).collect())
    assert _general(members, Pattern.begin("a", _a()).followed_by("b", _b())) == fb
    fba = sorted((r.a_seq, r.b_seq, 2) for r in patterns.followed_by_any(members, KEY, ORDER, _a(), _b()).collect())
    assert _general(members, Pattern.begin("a", _a()).followed_by_any("b", _b())) == fba


@pytest.mark.parametrize("lo,hi", [(2, 2), (2, 4), (1, None), (2, None)])
def test_loops(members, lo, hi):
    native = _loop_rows(patterns.loop_next(members, KEY, ORDER, _a(), _b(), lo, hi))
    p = Pattern.begin("a", _a())
    p = p.times(lo, hi) if hi is not None else p.times_or_more(lo)
    assert _general(members, p.next("b", _b())) == native


def test_greedy_and_optional(members):
    b_only = _b() & ~_a()
    native = _loop_rows(patterns.loop_next(members, KEY, ORDER, _a(), b_only, 2, 7))
    assert _general(members, Pattern.begin("a", _a()).times(2, 7).greedy().next("b", b_only)) == native
    native = _loop_rows(patterns.loop_next(members, KEY, ORDER, _a(), _b(), 2, 2, optional=True))
    assert _general(members, Pattern.begin("a", _a()).times(2).optional().next("b", _b())) == native


def test_until_and_negation(members):
    spans = patterns.until_spans(members, KEY, ORDER, _a(), _b())
    native = sorted((r.a_seqs[0], r.a_seqs[-1], r.n_a) for r in spans.collect())
    a_not_stop = _a() & ~F.coalesce(_b(), F.lit(False))
    assert _general(members, Pattern.begin("a", a_not_stop).one_or_more().until(_b())) == native
    nn = sorted((r.a_seq, r.a_seq, 1) for r in
                patterns.not_next(members, KEY, ORDER, _a(), F.col("class_id") == "3").collect())
    assert _general(members, Pattern.begin("a", _a()).not_next("x", F.col("class_id") == "3")) == nn


def test_within_timeouts(members):
    native = patterns.next_within(members, KEY, ORDER, _a(), _b(), "clock", 2.0)
    want = sorted((r.a_seq, r.status) for r in native.collect())
    out = match(members, KEY, ORDER, "clock", Pattern.begin("a", _a()).next("b", _b()).within(2))
    got = sorted((r.start_seq, r.status) for r in out.collect())
    assert got == want


def test_time_chunks_give_the_same_matches(members):
    import eventlens.operators.matcher as m
    p = Pattern.begin("a", _a()).one_or_more().next("b", _b()).followed_by("c", F.col("age") == 18).within(20)
    old = (m.CHUNK_FACTOR, m.MIN_CHUNK_US)
    try:
        m.CHUNK_FACTOR = 10 ** 9                 # one chunk per key
        whole = sorted(tuple(r) for r in match(members, KEY, ORDER, "clock", p)
                       .select("status", "start_seq", "end_seq", "n_rows").collect())
        m.CHUNK_FACTOR, m.MIN_CHUNK_US = 1, 1   # chunks as short as the bound itself
        small = sorted(tuple(r) for r in match(members, KEY, ORDER, "clock", p)
                       .select("status", "start_seq", "end_seq", "n_rows").collect())
    finally:
        m.CHUNK_FACTOR, m.MIN_CHUNK_US = old
    assert whole == small and len(whole) > 0


def test_iterative_condition(spark):
    from .conftest import at
    rows = [(1, "u", "x", at(1)), (2, "u", "x", at(2)), (3, "u", "y", at(3)), (4, "u", "y", at(4))]
    df = spark.createDataFrame(rows, "seq long, user string, ip string, ts timestamp")
    p = Pattern.begin("a", F.lit(True)).followed_by("b", F.lit(True)) \
        .where_iterative(lambda row, m: row["ip"] != m["a"][0]["ip"], ["ip"])
    out = match(df, "user", ["ts", "seq"], "ts", p)
    # each login with the first later login from another address
    assert sorted((r.start_seq, r.end_seq) for r in out.collect()) == [(1, 3), (2, 3)]


def test_matcher_across_tiny_batches(spark, members):
    p = Pattern.begin("a", _a()).one_or_more().next("b", _b()).followed_by("c", F.col("age") == 18).within(60)
    q = Pattern.begin("a", _a()).followed_by_any("b", _b())
    want = [_general(members, p), _general(members, q)]
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        got = [_general(members, p), _general(members, q)]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert got == want


def test_absence_at_the_end_is_decided_when_time_is_up(spark):
    from .conftest import at
    rows = [(1, "aox", "a", at(0)), (2, "aox", "o", at(1)), (3, "aox", "x", at(2)), (4, "a", "a", at(0)), (5, "late", "a", at(0)),
            (6, "late", "o", at(5)), (7, "late", "x", at(10)), (8, "ax", "a", at(0)), (9, "ax", "x", at(1)), (10, "aa", "a", at(0)), (11, "aa", "a", at(4))]
    df = spark.createDataFrame(rows, "seq long, key string, kind string, ts timestamp")
    lone = Pattern.begin("a", F.col("kind") == "a").not_followed_by("x", F.col("kind") == "x")
    found = match(df, "key", ["ts", "seq"], "ts", lone.within(10)).collect()
    assert sorted((r.key, r.start_seq, r.status) for r in found) == [("a", 4, "match"), ("aa", 10, "match"), ("aa", 11, "match"), ("late", 5, "match")]
    with pytest.raises(ValueError):
        match(df, "key", ["ts", "seq"], "ts", lone)


def test_a_complete_match_does_not_time_out(spark):
    from .conftest import at
    df = spark.createDataFrame([(1, "k", "a", at(0)), (2, "k", "b", at(1)), (3, "k", "o", at(50))], "seq long, key string, kind string, ts timestamp")
    found = match(df, "key", ["ts", "seq"], "ts", Pattern.begin("a", F.col("kind") == "a").followed_by("b", F.col("kind") == "b").within(10))
    assert [(r.status, r.start_seq, r.end_seq) for r in found.collect()] == [("match", 1, 2)]
