"""Per-key running state, one output per input row.

Each function here is the table form of a keyed stateful stream program: rows
are taken in arrival order per key, and every row sees the state left by the
rows before it plus itself.  All of them run on the skew-safe scan in
:mod:`eventlens.operators.scan`; the streaming forms live in
:mod:`eventlens.streaming`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import scan


def held_value(df: DataFrame, keys: list[str], arrival: list[str], rank: list[Column],
               value: Column, name: str = "held", buckets: int | None = None) -> DataFrame:
    """Running "greatest so far": the ``value`` of the row ranked highest by
    ``rank`` among the key's rows up to this one.  Put arrival (ascending or
    negated) last in ``rank`` to choose which arrival wins ties.
    """
    out = scan.running(df, keys, arrival, [scan.latest_by(name, rank, value)], buckets=buckets)
    return out.withColumn(name, F.col(f"{name}.v"))


def last_n(df: DataFrame, keys: list[str], arrival: list[str], value: Column, n: int = 2,
           name: str = "last_n", buckets: int | None = None) -> DataFrame:
    """The values of the key's last ``n`` rows, this one included, oldest first.

    ``n = 2`` is one "previous row" scan.  Larger ``n`` numbers the rows and
    fetches the ``n`` wanted rows by an equi-join on (key, number), so no
    per-key list is ever collected.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    if n == 1:
        return df.withColumn(name, F.array(value))
    if n == 2:
        prev = scan.running(df, keys, arrival, [scan.previous("_p1", arrival, value)], buckets=buckets)
        elems = F.when(F.col("_p1").isNull(), F.array(value)) \
                 .otherwise(F.array(F.col("_p1.v.x"), value))
        return prev.withColumn(name, elems).drop("_p1")
    out = scan.running(df, keys, arrival, [scan.count("_rn")], buckets=buckets)
    # General n: each row asks for the rows numbered rn-n+1 .. rn of its key
    # (an equi-join on key and number, so hot keys spread over tasks).
    kk = [f"_k{i}" for i in range(len(keys))]
    base = out.select(*[F.col(k).alias(a) for k, a in zip(keys, kk)],
                      F.col("_rn").alias("_brn"), value.alias("_val"))
    want = out.select(*[F.col(k).alias(a) for k, a in zip(keys, kk)], F.col("_rn").alias("_wrn"),
                      F.explode(F.sequence(F.greatest(F.col("_rn") - n + 1, F.lit(1)), F.col("_rn"))).alias("_want"))
    cond = [want[a].eqNullSafe(base[a]) for a in kk] + [want["_want"] == base["_brn"]]
    lists = want.join(base, cond, "inner").groupBy(*[want[a] for a in kk], "_wrn").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_brn", "_val"))), lambda x: x["_val"]).alias(name))
    back = [out[k].eqNullSafe(lists[a]) for k, a in zip(keys, kk)] + [out["_rn"] == lists["_wrn"]]
    return out.join(lists, back, "left").select(*[out[c] for c in df.columns], lists[name])


def running_mean(df: DataFrame, keys: list[str], arrival: list[str], value: Column,
                 buckets: int | None = None) -> DataFrame:
    """Running row count (``n_rows``) and mean of non-null ``value`` (``avg``)."""
    out = scan.running(df, keys, arrival, [
        scan.count("n_rows"), scan.count("_nv", value), scan.total("_sv", value.cast("double"))],
        buckets=buckets)
    return out.withColumn("avg", F.when(F.col("_nv") > 0, F.col("_sv") / F.col("_nv"))).drop("_nv", "_sv")


def ttl_history(df: DataFrame, keys: list[str], arrival: list[str], clock: str, ttl_seconds: float,
                value: Column, buckets: int | None = None) -> DataFrame:
    """A history list whose entries expire ``ttl`` after the key's last access.

    Every row reads and rewrites the whole list, so the list restarts with the
    current row when the gap since the key's previous row is at least ``ttl``
    and otherwise grows by one.  Adds ``history_size`` and ``history_first``
    (``value`` of the oldest live entry).
    """
    buckets = scan.resolve_buckets(df, buckets, arrival[0], keys)
    ttl_us = int(round(ttl_seconds * 1_000_000))
    step1 = scan.running(df, keys, arrival, [
        scan.count("_rn"), scan.previous("_prev", arrival, F.col(clock))], buckets=buckets)
    reset = F.col("_prev").isNull() | \
        ((F.unix_micros(F.col(clock)) - F.unix_micros(F.col("_prev.v.x"))) >= ttl_us)
    marked = step1.withColumn("_reset", reset)
    reset_row = F.when(F.col("_reset"), F.struct(
        F.struct(*[F.col(c) for c in arrival]).alias("k"),
        F.struct(F.col("_rn").alias("rn"), value.alias("x")).alias("v")))
    step2 = scan.running(marked, keys, arrival, [scan.Agg("_last_reset", "max", reset_row)], buckets=buckets)
    return step2.select(*df.columns,
                        (F.col("_rn") - F.col("_last_reset.v.rn") + 1).alias("history_size"),
                        F.col("_last_reset.v.x").alias("history_first"))
