"""Sequence-pattern goldens: each letter is one row of one key.

A has age 20, B has class '2', X has neither; As and Bs are numbered
separately from 0.  Expected matches are written ``{b: {starts}}``.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlens.operators import patterns

from .conftest import at

KEY, ORDER = "feed", ["clock", "seq"]


def _rows(spark, letters: str):
    rows = []
    for i, ch in enumerate(letters):
        rows.append((i, "f", "2" if ch == "B" else "5", 20 if ch == "A" else 30, at(i)))
    df = spark.createDataFrame(rows, "seq long, feed string, class_id string, age int, clock timestamp")
    a_no = {i: n for n, i in enumerate([i for i, c in enumerate(letters) if c == "A"])}
    b_no = {i: n for n, i in enumerate([i for i, c in enumerate(letters) if c == "B"])}
    return df, a_no, b_no


def _a():
    return F.col("age") == 20


def _b():
    return F.col("class_id") == "2"


def _pairs(out, a_no, b_no):
    res = {}
    for r in out.collect():
        res.setdefault(b_no[r.b_seq], set()).add(a_no[r.a_seq])
    return res


def _loops(out, a_no, b_no):
    res = {}
    for r in out.collect():
        start = a_no[r.a_seqs[0]] if r.a_seqs else None
        res.setdefault(b_no[r.b_seq], set()).add(start)
    return res


def test_next(spark):
    df, a, b = _rows(spark, "ABAAXAAAB")
    assert _pairs(patterns.next_pairs(df, KEY, ORDER, _a(), _b(), buckets=2), a, b) == {0: {0}, 1: {5}}


def test_followed_by(spark):
    df, a, b = _rows(spark, "ABAABAXAXB")
    got = _pairs(patterns.followed_by(df, KEY, ORDER, _a(), _b(), buckets=2), a, b)
    assert got == {0: {0}, 1: {1, 2}, 2: {3, 4}}


def test_followed_by_any(spark):
    df, a, b = _rows(spark, "ABBAABAAAXBB")
    got = _pairs(patterns.followed_by_any(df, KEY, ORDER, _a(), _b(), buckets=2), a, b)
    assert got == {0: {0}, 1: {0}, 2: {0, 1, 2}, 3: set(range(6)), 4: set(range(6))}


def test_times(spark):
    df, a, b = _rows(spark, "AABAAAB")
    got = _loops(patterns.loop_next(df, KEY, ORDER, _a(), _b(), 2, 2, buckets=2), a, b)
    assert got == {0: {0}, 1: {3}}


def test_times_range(spark):
    df, a, b = _rows(spark, "ABAABAAABAAAABAAAAABB")
    got = _loops(patterns.loop_next(df, KEY, ORDER, _a(), _b(), 2, 4, buckets=2), a, b)
    assert got == {1: {0, 1}, 2: {2, 3, 4}, 3: {6, 7, 8}, 4: {11, 12, 13}}


def test_one_or_more(spark):
    df, a, b = _rows(spark, "ABAABAAAB")
    out = patterns.loop_next(df, KEY, ORDER, _a(), _b(), 1, None, buckets=2)
    assert _loops(out, a, b) == {0: {0}, 1: {0, 1, 2}, 2: set(range(6))}
    # the loop's rows are the As numbered r-L+1 .. r, in order
    longest = max(out.collect(), key=lambda r: r.n_a)
    assert [a[s] for s in longest.a_seqs] == list(range(6))


def test_times_or_more(spark):
    df, a, b = _rows(spark, "ABAABAAAB")
    got = _loops(patterns.loop_next(df, KEY, ORDER, _a(), _b(), 2, None, buckets=2), a, b)
    assert got == {1: {0, 1}, 2: set(range(5))}


def test_optional(spark):
    df, a, b = _rows(spark, "BAAB")
    got = _loops(patterns.loop_next(df, KEY, ORDER, _a(), _b(), 2, 2, optional=True, buckets=2), a, b)
    assert got == {0: {None}, 1: {None, 0}}


def test_greedy(spark):
    df, a, b = _rows(spark, "ABAABAAABAAAABAABABB")
    got = _loops(patterns.loop_next(df, KEY, ORDER, _a(), _b() & ~_a(), 2, 7, buckets=2), a, b)
    assert got == {1: {0, 1}, 2: set(range(5)), 3: set(range(3, 9)), 4: set(range(5, 11)), 5: set(range(6, 12))}


def test_until(spark):
    df, a, b = _rows(spark, "AABAXAAB")
    out = patterns.until_spans(df, KEY, ORDER, _a(), _b(), buckets=2)
    got = sorted(tuple(a[s] for s in r.a_seqs) for r in out.collect())
    # segments {a0, a1} and {a2, a3, a4}: every span i..j inside a segment
    assert got == sorted([(0,), (1,), (0, 1), (2,), (3,), (4,), (2, 3), (3, 4), (2, 3, 4)])


def test_not_next_and_strict_chain(spark):
    rows = [(0, "f", "5", 20, at(0)), (1, "f", "3", 30, at(1)), (2, "f", "5", 20, at(2)),
            (3, "f", "5", 15, at(3)), (4, "f", "5", 18, at(4)), (5, "f", "5", 20, at(5))]
    df = spark.createDataFrame(rows, "seq long, feed string, class_id string, age int, clock timestamp")
    nn = patterns.not_next(df, KEY, ORDER, _a(), F.col("class_id") == "3", buckets=2)
    assert sorted(r.a_seq for r in nn.collect()) == [2]        # a0 is followed by class 3; a2 is last
    chain = patterns.strict_chain(df, KEY, ORDER, [F.col("age") == 20, F.col("age") == 15, F.col("age") == 18])
    assert [(r.s1_seq, r.s2_seq, r.s3_seq) for r in chain.collect()] == [(2, 3, 4)]


def test_next_within_timeout(spark):
    rows = [(0, "f", "5", 20, at(0)), (1, "f", "2", 30, at(1)),      # match
            (2, "f", "5", 20, at(10)), (3, "f", "2", 30, at(12)),    # next comes at the deadline: timeout
            (4, "f", "5", 20, at(20)), (5, "f", "5", 30, at(21)),    # next is not B: dies
            (6, "f", "5", 20, at(30))]                               # no next row: timeout
    df = spark.createDataFrame(rows, "seq long, feed string, class_id string, age int, clock timestamp")
    out = patterns.next_within(df, KEY, ORDER, _a(), _b(), "clock", 2.0, buckets=2)
    got = sorted((r.a_seq, r.status, r.b_seq) for r in out.collect())
    assert got == [(0, "match", 1), (2, "timeout", None), (6, "timeout", None)]


def test_null_values_satisfy_no_step(spark):
    rows = [(0, "f", None, None, at(0)), (1, "f", "2", None, at(1)), (2, "f", None, 20, at(2))]
    df = spark.createDataFrame(rows, "seq long, feed string, class_id string, age int, clock timestamp")
    assert patterns.next_pairs(df, KEY, ORDER, _a(), _b()).count() == 0
    assert patterns.followed_by(df, KEY, ORDER, _a(), _b()).count() == 0


def test_loops_are_cut_from_the_longest_match_after_all_joins(spark, monkeypatch):
    """Matches hold far more rows than the input, so none may be joined or grouped."""
    df, a, b = _rows(spark, "AAXAABAAAB")
    monkeypatch.setattr(patterns, "PIECE", 2)
    out = patterns.loop_next(df, KEY, ORDER, _a(), _b(), 2, None, buckets=1)
    found = {(b[r.b_seq], r.n_a): [a[s] for s in r.a_seqs] for r in out.collect()}
    assert found == {(i, n): [*range(top - n, top)] for i, top in ((0, 4), (1, 7)) for n in range(2, top + 1)}
    for made, column in ((out, "n_a"), (patterns.until_spans(df, KEY, ORDER, _a(), _b(), buckets=1), "_j")):
        plan = made._jdf.queryExecution().optimizedPlan().toString()
        assert plan.index(f"[{column}#") < min(plan.index("Join"), plan.index("Aggregate"))


def test_many_rows_before_one_end_make_one_match_per_start(spark):
    """As many as fill more than one piece."""
    n = patterns.PIECE + 50
    df, a, b = _rows(spark, "A" * n + "B")
    found = patterns.loop_next(df, KEY, ORDER, _a(), _b(), 2, None, buckets=1)
    ends = found.selectExpr("n_a", "size(a_seqs) AS size", "a_seqs[0] AS first", "a_seqs[n_a - 1] AS last")
    assert sorted(tuple(r) for r in ends.collect()) == [(i, i, n - i, n - 1) for i in range(2, n + 1)]
