"""Sequence patterns over keyed, ordered rows, planned natively.

Pattern steps are boolean ``Column`` predicates (a null predicate is false).
The common pattern shapes reduce to a few ordered quantities per key, all
computed with the skew-safe scan (:mod:`eventlens.operators.scan`):

* the previous row (strict contiguity, ``next``) and, by scanning in reverse
  order, the next row;
* running counts of the rows that satisfy a step (``ra`` = number of A rows
  so far), which number the rows of a loop;
* the first later row that satisfies a step (relaxed contiguity,
  ``followedBy``), as a running minimum in reverse order.

Matches that hold several rows of a loop (``times``, ``oneOrMore`` ...) are
then produced as ranges of row numbers and resolved by an equi-join with the
rows in pieces of ``PIECE`` numbers, so even a key with a third of all rows is
spread over many tasks.  Only the longest match of each end is put together
that way; the shorter ones are cut from it, without a shuffle.  Where the definition of a pattern makes its output grow with the
square of a key's length (``followedByAny``, ``oneOrMore``, ``until``), the
output rows are generated from ranges in parallel, never by pairing rows
inside one task.

Loop formula for ``A{lo,hi}`` strictly followed by ``B``: take each B whose
previous row is an A numbered ``r``; emit one match per length ``L`` from
``lo`` to ``min(hi, r)``, made of the As numbered ``r - L + 1`` to ``r``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import scan


#: Rows of a loop that are joined as one array.
PIECE = 1000


def _pred(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _reverse_order(df: DataFrame, order: list[str]) -> tuple[DataFrame, list[str]]:
    """Columns that sort the rows in the opposite order of ``order``."""
    cols = []
    for i, c in enumerate(order):
        t = df.schema[c].dataType.simpleString()
        if t.startswith("timestamp"):
            e = -F.unix_micros(F.col(c))
        else:
            e = -F.col(c)
        cols.append(e.alias(f"_rev{i}"))
    return df.select("*", *cols), [f"_rev{i}" for i in range(len(order))]


def with_neighbours(df: DataFrame, key: str, order: list[str], prev_value: Column | None = None,
                    next_value: Column | None = None, buckets: int | None = None) -> DataFrame:
    """Add ``_prev`` / ``_next``: the previous / next row's value within the key
    (read ``.v.x``; the struct itself is null at the key's edge)."""
    buckets = scan.resolve_buckets(df, buckets, order[0], [key])
    out = df
    if prev_value is not None:
        out = scan.running(out, [key], order, [scan.previous("_prev", order, prev_value)], buckets=buckets)
    if next_value is not None:
        rev, rorder = _reverse_order(out, order)
        out = scan.running(rev, [key], rorder, [scan.previous("_next", rorder, next_value)], buckets=buckets) \
            .drop(*rorder)
    return out


# ------------------------------------------------------------------ single-step and strict pairs


def where_variants(df: DataFrame, variants: dict[str, Column], keep: list[str]) -> DataFrame:
    """One row per input row and satisfied single-step condition (column ``variant``)."""
    names = F.array(*[F.when(_pred(c), F.lit(n)) for n, c in variants.items()])
    return df.select(*keep, F.explode(F.filter(names, lambda x: x.isNotNull())).alias("variant"))


def next_pairs(df: DataFrame, key: str, order: list[str], a: Column, b: Column, seq: str = "seq",
               buckets: int | None = None) -> DataFrame:
    """``A.next(B)``: each A whose very next row in the key is a B.

    Returns ``key, a_seq, b_seq``.  A row may be both A and B.
    """
    x = df.select(key, *order, F.col(seq).alias("_seq"), _pred(a).alias("_a"), _pred(b).alias("_b"))
    x = with_neighbours(x, key, order, prev_value=F.struct(F.col("_a").alias("a"), F.col("_seq").alias("s")),
                        buckets=buckets)
    hit = x.where(F.col("_b") & F.coalesce(F.col("_prev.v.x.a"), F.lit(False)))
    return hit.select(key, F.col("_prev.v.x.s").alias("a_seq"), F.col("_seq").alias("b_seq"))


def not_next(df: DataFrame, key: str, order: list[str], a: Column, x: Column, seq: str = "seq",
             buckets: int | None = None) -> DataFrame:
    """``A.notNext(X)``: each A whose next row exists and is not an X; the match holds A only."""
    y = df.select(key, *order, F.col(seq).alias("_seq"), _pred(a).alias("_a"), _pred(x).alias("_x"))
    y = with_neighbours(y, key, order, prev_value=F.struct(F.col("_a").alias("a"), F.col("_seq").alias("s")),
                        buckets=buckets)
    hit = y.where(~F.col("_x") & F.coalesce(F.col("_prev.v.x.a"), F.lit(False)))
    return hit.select(key, F.col("_prev.v.x.s").alias("a_seq"))


def strict_chain(df: DataFrame, key: str, order: list[str], steps: list[Column], seq: str = "seq",
                 buckets: int | None = None) -> DataFrame:
    """``S1.next(S2).next(S3)...``: runs of adjacent rows satisfying the steps in turn.

    Each row carries the previous row's (flags, seqs) forward, one scan per
    extra step.  Returns ``key, s1_seq, s2_seq, ...``.
    """
    buckets = scan.resolve_buckets(df, buckets, order[0], [key])
    n = len(steps)
    y = df.select(key, *order, F.col(seq).alias("_seq"),
                  *[_pred(s).alias(f"_s{i}") for i, s in enumerate(steps)])
    # _ok{i}: the chain of steps 0..i ends at this row; _q{i}: seqs of that chain
    y = y.withColumn("_ok0", F.col("_s0")).withColumn("_q0", F.array(F.col("_seq")))
    for i in range(1, n):
        y = scan.running(y, [key], order, [scan.previous("_p", order, F.struct(
            F.col(f"_ok{i - 1}").alias("ok"), F.col(f"_q{i - 1}").alias("q")))], buckets=buckets)
        ok = F.col(f"_s{i}") & F.coalesce(F.col("_p.v.x.ok"), F.lit(False))
        y = y.withColumn(f"_ok{i}", ok) \
             .withColumn(f"_q{i}", F.when(ok, F.array_append(F.col("_p.v.x.q"), F.col("_seq")))).drop("_p")
    hit = y.where(F.col(f"_ok{n - 1}"))
    return hit.select(key, *[F.col(f"_q{n - 1}")[i].alias(f"s{i + 1}_seq") for i in range(n)])


def next_within(df: DataFrame, key: str, order: list[str], a: Column, b: Column, clock: str,
                within_seconds: float, seq: str = "seq", buckets: int | None = None) -> DataFrame:
    """``A.next(B).within(d)`` with timeouts.

    For each A: if its next row is a B arriving before ``A.clock + d``, status
    ``match``; if the next row arrives at or after ``A.clock + d``, or there is
    none, status ``timeout`` stamped ``timeout_at = A.clock + d``; otherwise
    the partial match dies.  Returns ``key, status, a_seq, b_seq, timeout_at``.
    """
    d_us = int(round(within_seconds * 1e6))
    y = df.select(key, *order, F.col(clock).alias("_clock"), F.col(seq).alias("_seq"), _pred(a).alias("_a"),
                  _pred(b).alias("_b"))
    y = with_neighbours(y, key, order, next_value=F.struct(
        F.col("_b").alias("b"), F.col("_seq").alias("s"), F.unix_micros("_clock").alias("c")), buckets=buckets)
    y = y.where(F.col("_a"))
    due = F.unix_micros("_clock") + d_us
    nxt = F.col("_next.v.x")
    status = F.when(F.col("_next").isNull() | (nxt["c"] >= due), "timeout") \
        .when(nxt["b"], "match")
    out = y.withColumn("status", status).where(F.col("status").isNotNull())
    return out.select(key, "status", F.col("_seq").alias("a_seq"),
                      F.when(F.col("status") == "match", nxt["s"]).alias("b_seq"),
                      F.when(F.col("status") == "timeout", F.timestamp_micros(due)).alias("timeout_at"))


# ------------------------------------------------------------------ relaxed contiguity


def followed_by(df: DataFrame, key: str, order: list[str], a: Column, b: Column, seq: str = "seq",
                buckets: int | None = None) -> DataFrame:
    """``A.followedBy(B)``: each A with the first B strictly after it (several As may share one B).

    The first later B is a running minimum in reverse order, so no join.
    Returns ``key, a_seq, b_seq``.
    """
    y = df.select(key, *order, F.col(seq).alias("_seq"), _pred(a).alias("_a"), _pred(b).alias("_b"))
    rev, rorder = _reverse_order(y, order)
    first_b = F.when(F.col("_b"), F.struct(*[F.col(c) for c in order], F.col("_seq").alias("_s")))
    out = scan.running(rev, [key], rorder, [scan.smallest("_nb", first_b, inclusive=False)], buckets=buckets)
    hit = out.where(F.col("_a") & F.col("_nb").isNotNull())
    return hit.select(key, F.col("_seq").alias("a_seq"), F.col("_nb._s").alias("b_seq"))


def numbered(df: DataFrame, key: str, order: list[str], flags: dict[str, Column],
             buckets: int | None = None) -> DataFrame:
    """Add ``_n_<flag>``: running count of rows satisfying each flag (inclusive)."""
    y = df.select("*", *[_pred(c).alias(f"_f_{n}") for n, c in flags.items()])
    return scan.running(y, [key], order, [scan.count(f"_n_{n}", F.when(F.col(f"_f_{n}"), 1))
                                          for n in flags], buckets=buckets)


def followed_by_any(df: DataFrame, key: str, order: list[str], a: Column, b: Column, seq: str = "seq",
                    buckets: int | None = None) -> DataFrame:
    """``A.followedByAny(B)``: every A with every B strictly after it.

    Bs are numbered per key; an A after ``c`` Bs pairs with Bs ``c+1 .. total``.
    The pairs are generated as number ranges and resolved by an equi-join on
    ``(key, b number)``.  Returns ``key, a_seq, b_seq``.
    """
    y = numbered(df.select(key, *order, F.col(seq).alias("_seq"), _pred(a).alias("_ia"), _pred(b).alias("_ib")),
                 key, order, {"b": F.col("_ib")}, buckets=buckets)
    bs = y.where(F.col("_ib")).select(F.col(key).alias("_bk"), F.col("_n_b").alias("_bno"), F.col("_seq").alias("b_seq"))
    totals = bs.groupBy("_bk").agg(F.max("_bno").alias("_total"))
    as_ = y.where(F.col("_ia")).join(totals, y[key] == totals["_bk"], "inner") \
        .where(F.col("_n_b") < F.col("_total")) \
        .select(key, F.col("_seq").alias("a_seq"),
                F.explode(F.sequence(F.col("_n_b") + 1, F.col("_total"))).alias("_want"))
    j = as_.join(bs, (as_[key] == bs["_bk"]) & (as_["_want"] == bs["_bno"]), "inner")
    return j.select(key, "a_seq", "b_seq")


# ------------------------------------------------------------------ loops


def loop_rows(spans: DataFrame, rows: DataFrame, key: str, number: str, first: Column, last: Column) -> DataFrame:
    """Add ``_rows``: the ``_seq`` of the key's ``rows`` numbered ``first`` to ``last``, in order."""
    piece = F.floor(F.col(number) / PIECE)
    pieces = rows.groupBy(F.col(key).alias("_ak"), piece.alias("_piece")) \
        .agg(F.sort_array(F.collect_list(F.struct(F.col(number).alias("n"), F.col("_seq").alias("s")))).alias("_held"))
    wanted = spans.select("*", first.alias("_first"), last.alias("_last")) \
        .withColumn("_want", F.explode(F.sequence(F.floor(F.col("_first") / PIECE), F.floor(F.col("_last") / PIECE))))
    held = wanted.join(pieces, (wanted[key] == pieces["_ak"]) & (wanted["_want"] == pieces["_piece"])) \
        .withColumn("_held", F.filter("_held", lambda e: e["n"].between(F.col("_first"), F.col("_last"))))
    return held.groupBy(*spans.columns).agg(F.sort_array(F.collect_list(F.struct("_want", F.col("_held.s").alias("s")))).alias("_parts")) \
        .select(*spans.columns, F.flatten("_parts.s").alias("_rows"))


def loop_next(df: DataFrame, key: str, order: list[str], a: Column, b: Column, lo: int, hi: int | None,
              optional: bool = False, seq: str = "seq", buckets: int | None = None) -> DataFrame:
    """``A{lo,hi}.next(B)`` (``hi`` None = unbounded), one match per feasible length.

    With ``optional``, every B also matches alone (``n_a = 0``).  Returns
    ``key, b_seq, n_a, a_seqs`` (A seqs in order).
    """
    buckets = scan.resolve_buckets(df, buckets, order[0], [key])
    y = df.select(key, *order, F.col(seq).alias("_seq"), _pred(a).alias("_ia"), _pred(b).alias("_ib"))
    y = numbered(y, key, order, {"a": F.col("_ia")}, buckets=buckets)
    y = scan.running(y, [key], order, [scan.previous("_p", order, F.struct(
        F.col("_ia").alias("a"), F.col("_n_a").alias("r")))], buckets=buckets)
    r = F.col("_p.v.x.r")
    ends = y.where(F.col("_ib") & F.coalesce(F.col("_p.v.x.a"), F.lit(False)) & (r >= lo)) \
        .select(key, F.col("_seq").alias("b_seq"), r.alias("_r"),
                (r if hi is None else F.least(r, F.lit(hi))).cast("bigint").alias("_top"))
    longest = loop_rows(ends, y.where(F.col("_ia")), key, "_n_a", F.col("_r") - F.col("_top") + 1, F.col("_r"))
    out = longest.select(key, "b_seq", "_top", "_rows", F.explode(F.sequence(F.lit(lo).cast("bigint"), "_top")).alias("n_a")) \
        .select(key, "b_seq", "n_a", F.slice("_rows", (F.col("_top") - F.col("n_a") + 1).cast("int"), F.col("n_a").cast("int")).alias("a_seqs"))
    if optional:
        alone = y.where(F.col("_ib")).select(key, F.col("_seq").alias("b_seq"), F.lit(0).cast("bigint").alias("n_a"),
                                             F.array().cast("array<bigint>").alias("a_seqs"))
        out = out.unionByName(alone)
    return out


def until_spans(df: DataFrame, key: str, order: list[str], a: Column, stop: Column, seq: str = "seq",
                buckets: int | None = None) -> DataFrame:
    """``A.oneOrMore.until(STOP)``: every span of As (i..j) within a segment
    between stop rows; stop rows appear in no match.  Returns ``key, a_seqs, n_a``."""
    y = df.select(key, *order, F.col(seq).alias("_seq"), _pred(stop).alias("_is"),
                  (~_pred(stop) & _pred(a)).alias("_ia"))
    y = numbered(y, key, order, {"s": F.col("_is"), "a": F.col("_ia")}, buckets=buckets)
    as_ = y.where(F.col("_ia"))
    seg = as_.groupBy(key, "_n_s").agg(F.min("_n_a").alias("_lo"), F.max("_n_a").alias("_hi"))
    whole = loop_rows(seg, as_, key, "_n_a", F.col("_lo"), F.col("_hi"))
    starts = whole.select(key, "_lo", "_hi", "_rows", F.explode(F.sequence("_lo", "_hi")).alias("_i"))
    spans = starts.select(key, "_lo", "_i", "_rows", F.explode(F.sequence("_i", "_hi")).alias("_j"))
    n_a = F.col("_j") - F.col("_i") + 1
    return spans.select(key, F.slice("_rows", (F.col("_i") - F.col("_lo") + 1).cast("int"), n_a.cast("int")).alias("a_seqs"), n_a.alias("n_a"))
