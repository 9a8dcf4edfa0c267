"""Ready-made monitors: unpaid orders, overheating sensors, changing login addresses.

Each monitor is built from the generic operators:

* ``order_timeouts``: per order, the first payment at or after each creation
  is a running minimum in reverse time order (one scan per piece of time); it serves
  the creation when it falls before the deadline, else the creation times
  out.
* ``hot_runs``: every stretch of three or more hot readings spanning less than
  a bound, found within short pieces of time after one shuffle.
* ``first_change_within``: each login paired with the first later login from
  another address within a bound, found through address runs and the next
  distinct arrival time (scans within pieces of time, no pairing).
* ``address_runs``: every login, and at the start of each new address run the
  first login of the previous run (two ordered scans).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import scan


#: Pieces of time are so many times as long as what reaches from one into the next.
PIECE_BOUNDS = 10


def in_pieces(df: DataFrame, first_us: Column, time_us: Column, bound_us: int) -> DataFrame:
    """Each row once for every piece of time that it is needed in, from that of ``first_us`` to that of ``time_us``.

    ``_piece`` is the start of the piece; ``_own`` is true in the piece of ``time_us``.
    Rows without a time have a piece to themselves.
    """
    size = F.lit(PIECE_BOUNDS * max(bound_us, 1)).cast("bigint")
    start = lambda t: t - F.pmod(t, size)
    return df.select("*", F.explode_outer(F.sequence(start(first_us), start(time_us), size)).alias("_piece")) \
        .withColumn("_own", F.col("_piece").eqNullSafe(start(time_us)))


def order_timeouts(orders: DataFrame, key: str, time_col: str, is_created: Column, is_paid: Column,
                   timeout_seconds: float, tie: list[str], payload: list[str],
                   buckets: int | None = None) -> DataFrame:
    """Pair each created row with the first paid row of the same key in
    ``[created, created + timeout)``; ties on time go to the smallest ``tie``.

    Rows of a key are ordered by time with created rows before paid rows of
    the same time; the first paid row at or after a creation is then a
    running minimum over paid rows in reverse order, so no creation is ever
    paired with more than the one payment it gets.  Each piece of time is
    scanned alone, together with the payments that are in time for its last
    creations, so a busy key is spread over its pieces.

    Returns ``key, created_at, outcome ('paid' | 'timeout'), <payload of the
    emitted row>, event_time, timeout_at``: the paid row for matches, the
    created row itself (and its deadline) for timeouts.
    """
    cols = list(dict.fromkeys([key, time_col, *tie, *payload]))
    rows = orders.select(*cols, F.coalesce(is_created, F.lit(False)).alias("_c"),
                         F.coalesce(is_paid, F.lit(False)).alias("_p")).where(F.col("_c") | F.col("_p"))
    timeout_us = int(round(timeout_seconds * 1e6))
    rows = in_pieces(rows, F.unix_micros(time_col) - F.when(F.col("_p"), timeout_us).otherwise(0), F.unix_micros(time_col), timeout_us)
    # dealt out before further columns are added
    rows = rows.repartition(key, "_piece").select(
        "*", F.unix_micros(time_col).alias("_t"), F.when(F.col("_c"), 0).otherwise(1).alias("_kind"),
        *[F.col(c).alias(f"_tie{i}") for i, c in enumerate(tie)])
    # reverse order: later times first, paid rows before created rows of the same time
    rev = rows.select("*", (-F.col("_t")).alias("_r0"), (-F.col("_kind")).alias("_r1"))
    order = ["_r0", "_r1", *[f"_tie{i}" for i in range(len(tie))]]
    first_paid = F.when(F.col("_p"), F.struct(F.col("_t").alias("t"), *[F.col(f"_tie{i}") for i in range(len(tie))],
                                               F.struct(*[F.col(c) for c in dict.fromkeys([time_col, *payload])])
                                               .alias("row")))
    scanned = scan.running(rev, [key, "_piece"], order, [scan.smallest("_fp", first_paid)], buckets=buckets or 1)
    created = scanned.where(F.col("_c") & F.col("_own"))
    paid_out = F.col("_fp").isNotNull() & (F.col("_fp.t") < F.col("_t") + timeout_us)
    return created.select(
        F.col(key), F.col(time_col).alias("created_at"),
        F.when(paid_out, "paid").otherwise("timeout").alias("outcome"),
        *[F.when(paid_out, F.col(f"_fp.row.{c}")).otherwise(F.col(c)).alias(c) for c in payload],
        F.when(paid_out, F.col(f"_fp.row.{time_col}")).otherwise(F.col(time_col)).alias("event_time"),
        F.when(~paid_out, F.timestamp_micros(F.col("_t") + timeout_us)).alias("timeout_at"))


def _dedupe_map(entries: Column) -> Column:
    """``map_from_entries`` where a repeated key keeps its last entry."""
    keys = F.array_distinct(F.transform(entries, lambda e: e["k"]))
    last = F.transform(keys, lambda k: F.struct(
        k.alias("k"), F.element_at(F.filter(entries, lambda e: e["k"] == k), -1)["v"].alias("v")))
    return F.map_from_entries(last)


def unclaimed_payments(orders: DataFrame, key: str, time_col: str, is_created: Column, is_paid: Column,
                       timeout_seconds: float, tie: list[str], buckets: int | None = None) -> DataFrame:
    """Paid rows that are the payment of no created row in ``order_timeouts``.

    A payment serves the last creation before it, and maybe earlier ones, if
    it is the first payment since then and in time.  So one scan per key, in
    the order of time, tells both.  Returns ``key, paid_at, <tie>,
    last_created_at`` and ``reason``: ``no_creation``, ``late`` or ``extra``.
    """
    rows = orders.select(key, *tie, F.unix_micros(time_col).alias("_t"), F.when(is_created, 0).when(is_paid, 1).alias("_kind")).where("_kind IS NOT NULL")
    seen = scan.running(rows, [key], ["_t", "_kind", *tie], [
        scan.largest("_created", F.when(F.col("_kind") == 0, F.col("_t"))),
        scan.largest("_paid", F.when(F.col("_kind") == 1, F.col("_t")), inclusive=False)], buckets=buckets)
    late = F.col("_t") - F.col("_created") >= int(round(timeout_seconds * 1e6))
    first = F.col("_paid").isNull() | (F.col("_paid") < F.col("_created"))
    reason = F.when(F.col("_created").isNull(), "no_creation").when(late, "late").when(~first, "extra")
    return seen.where("_kind = 1").select(key, F.timestamp_micros("_t").alias("paid_at"), *tie,
                                          F.timestamp_micros("_created").alias("last_created_at"), reason.alias("reason")) \
        .where("reason IS NOT NULL")


def hot_runs(readings: DataFrame, key: str, order: list[str], time_col: str, hot: Column, min_count: int,
             span_seconds: float, map_key: Column, map_value: Column, last_cols: dict[str, Column]) -> DataFrame:
    """Every stretch of consecutive hot readings ``i .. j`` (in ``order``, cool
    readings ignored) with at least ``min_count`` readings and
    ``time(j) - time(i) < span``.

    ``order`` starts with ``time_col``.  A key's readings are gathered in
    short pieces of time, each with the first ``span`` of the next piece, so
    one shuffle brings together all stretches that start in a piece, and a
    busy key is spread over its pieces.

    Returns ``key, first_time, last_time, n_readings``, ``last_cols`` of
    reading ``j`` and ``readings``: a map over the stretch from ``map_key`` to
    ``map_value`` (a repeated key keeps the later reading).
    """
    span_us = int(round(span_seconds * 1e6))
    time_us = F.unix_micros(time_col)
    piece = F.floor(time_us / (2 * span_us))
    pieces = F.when(time_us - piece * 2 * span_us < span_us, F.array(piece, piece - 1)).otherwise(F.array(piece))
    row = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], time_us.alias("t"), piece.alias("piece"), map_key.alias("k"),
                   map_value.alias("v"), *[v.alias(f"_x_{k}") for k, v in last_cols.items()])
    gathered = (readings.where(F.coalesce(hot, F.lit(False)) & F.col(key).isNotNull() & F.col(time_col).isNotNull())
                .select(key, row.alias("_r"), F.explode(pieces).alias("_piece"))
                .groupBy(key, "_piece").agg(F.sort_array(F.collect_list("_r")).alias("_all")).where(F.size("_all") >= min_count))
    starts = gathered.select(key, "_piece", "_all", F.posexplode("_all").alias("_i", "_first")).where("_first.piece = _piece")
    onward = F.filter(F.slice("_all", F.col("_i") + 1, F.size("_all")), lambda r: r["t"] < F.col("_first.t") + span_us)
    ends = starts.select(key, onward.alias("_near")).where(F.size("_near") >= min_count) \
        .select(key, "_near", F.explode(F.sequence(F.lit(min_count), F.size("_near"))).alias("_n"))
    runs = ends.select(key, F.slice("_near", F.lit(1), F.col("_n")).alias("_run"), F.col("_n").cast("bigint").alias("n_readings"))
    last = F.element_at("_run", -1)
    return runs.select(key, F.timestamp_micros(F.get("_run", F.lit(0))["t"]).alias("first_time"), F.timestamp_micros(last["t"]).alias("last_time"),
                       "n_readings", *[last[f"_x_{k}"].alias(k) for k in last_cols],
                       _dedupe_map(F.transform("_run", lambda r: F.struct(r["k"].alias("k"), r["v"].alias("v")))).alias("readings"))


def first_change_within(logins: DataFrame, key: str, at: str, addr: str, order: list[str], payload: list[str],
                        within_seconds: float, buckets: int | None = None) -> DataFrame:
    """Each login A with the first later login B (``B.at > A.at``, by ``order``,
    which must start with ``at``) whose address differs from A's, when
    ``B.at - A.at < within``.

    Without pairing logins: let F be the first login of the next distinct
    arrival time after A.  If F's address differs from A's, B is F; otherwise
    B is the first login of the address run that follows F's run.  A key's
    logins are gathered in pieces of time, each with the first ``within`` of
    the next piece, so one shuffle serves all scans, and a busy user is spread
    over the pieces.

    Returns ``key`` and ``earlier_<c>`` / ``later_<c>`` for ``c`` in ``payload``.
    """
    within_us = int(round(within_seconds * 1e6))
    time_us = F.unix_micros(at)
    cell, buckets = [key, "_piece"], buckets or 1
    x = logins.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(*dict.fromkeys([key, at, addr, *order, *payload]))
    x = in_pieces(x, time_us - within_us, time_us, within_us)
    x = scan.running(x, cell, order, [scan.count("_n"), scan.previous("_before", order, F.struct(F.col(at).alias("at"), F.col(addr).alias("addr")))],
                     buckets=buckets)
    before = F.col("_before.v.x")
    x = x.select("*", (-F.col("_n")).alias("_back"), (F.col("_before").isNull() | (before["at"] != F.col(at))).alias("_new_time"),
                 (F.col("_before").isNull() | ~before["addr"].eqNullSafe(F.col(addr))).alias("_new_run")).drop("_before")
    # backwards, the smallest number so far is the nearest login ahead
    row = F.struct(*[F.col(c) for c in dict.fromkeys([addr, at, *payload])])
    x = scan.running(x, cell, ["_back"], [scan.smallest("_run_ahead", F.when(F.col("_new_run"), F.struct("_n", row.alias("row"))), inclusive=False)],
                     buckets=buckets)
    ahead = F.struct("_n", row.alias("row"), F.col("_run_ahead.row").alias("next_run"))
    x = scan.running(x, cell, ["_back"], [scan.smallest("_ahead", F.when(F.col("_new_time"), ahead), inclusive=False)], buckets=buckets)
    b = F.when(~F.col(f"_ahead.row.{addr}").eqNullSafe(F.col(addr)), F.col("_ahead.row")).otherwise(F.col("_ahead.next_run"))
    hit = x.where("_own").withColumn("_b", b).where(F.unix_micros(F.col(f"_b.{at}")) - time_us < within_us)
    return hit.select(F.col(key), *[F.col(c).alias(f"earlier_{c}") for c in payload],
                      *[F.col(f"_b.{c}").alias(f"later_{c}") for c in payload])


def address_runs(logins: DataFrame, key: str, order: list[str], addr: str, payload: list[str],
                 buckets: int | None = None) -> DataFrame:
    """Every login with ``changed`` and, at the start of each address run after
    the first, ``stored_<c>`` from the first login of the previous run."""
    buckets = scan.resolve_buckets(logins, buckets, order[0], [key])
    s1 = scan.running(logins, [key], order, [scan.previous("_prev", order, F.col(addr))], buckets=buckets)
    start = F.col("_prev").isNull() | ~F.col("_prev.v.x").eqNullSafe(F.col(addr))
    s1 = s1.withColumn("_start", start)
    run_start = F.when(F.col("_start"), F.struct(F.struct(*[F.col(c) for c in order]).alias("k"),
                                                 F.struct(*[F.col(c) for c in payload]).alias("v")))
    s2 = scan.running(s1, [key], order, [scan.Agg("_stored", "max", run_start, inclusive=False)], buckets=buckets)
    changed = F.col("_start") & F.col("_prev").isNotNull()
    return s2.select(*logins.columns, changed.alias("changed"),
                     *[F.when(changed, F.col(f"_stored.v.{c}")).alias(f"stored_{c}") for c in payload])
