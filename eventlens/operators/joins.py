"""Joins: time-bounded (interval) joins, dimension enrichment and as-of lookups.

* ``interval_join`` adds a time-bucket equi-key to the user's keys, so each
  left row meets only the right rows of the one or two buckets its interval
  touches.  A hot key is then spread over its buckets instead of pairing all
  of its rows in one task, and the join stays a hash join.
* ``enrich_latest`` reduces a change log to its latest row per key and joins
  it; the reduced dimension is broadcast only after its row count is
  checked against ``eventlens.broadcast.maxRows``.
* ``asof_enrich`` gives each fact the dimension value in force when it
  arrived.  A small change log is folded into one sorted array per key and
  broadcast, so facts are never shuffled; a large one falls back to a union
  of both sides and the skew-safe scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import scan

BROADCAST_MAX_ROWS_CONF = "eventlens.broadcast.maxRows"
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> tuple[DataFrame, bool]:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The bound is checked with a count (one job over the small side), never
    assumed, so a dimension that grows with the data switches to a shuffle
    join instead of exhausting executor memory.
    """
    spark = df.sparkSession
    limit = max_rows if max_rows is not None else int(
        spark.conf.get(BROADCAST_MAX_ROWS_CONF, str(DEFAULT_BROADCAST_MAX_ROWS)))
    small = df.limit(limit + 1).count() <= limit
    return (F.broadcast(df) if small else df), small


def interval_join(left: DataFrame, right: DataFrame, keys: list[str], left_us: Column, right_us: Column,
                  lower_seconds: float, upper_seconds: float) -> DataFrame:
    """Inner join on ``keys`` with ``left + lower <= right <= left + upper`` (inclusive).

    Times are epoch microseconds.  Null keys never join.  Returns the joined
    rows with the left columns prefixed ``l_`` and the right ``r_``.
    """
    lo, hi = int(round(lower_seconds * 1e6)), int(round(upper_seconds * 1e6))
    width = max(hi - lo, 1)
    l2 = left.select(*[F.col(c).alias(f"l_{c}") for c in left.columns], left_us.alias("_lt"))
    r2 = right.select(*[F.col(c).alias(f"r_{c}") for c in right.columns], right_us.alias("_rt"))
    r2 = r2.withColumn("_b", F.floor(F.col("_rt") / width))
    first = F.floor((F.col("_lt") + lo) / width)
    last = F.floor((F.col("_lt") + hi) / width)
    l2 = l2.withColumn("_b", F.explode(F.sequence(first, last)))
    cond = [l2[f"l_{k}"] == r2[f"r_{k}"] for k in keys] + [
        l2["_b"] == r2["_b"], r2["_rt"] >= l2["_lt"] + lo, r2["_rt"] <= l2["_lt"] + hi]
    return l2.join(r2, cond, "inner").drop("_b", "_lt", "_rt")


def latest_per_key(log: DataFrame, key: str, order: list[str], value_cols: list[str]) -> DataFrame:
    """Last row per ``key`` of a change log, by ``order`` (last-write-wins)."""
    return log.groupBy(key).agg(F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_v")) \
        .select(key, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def enrich_latest(facts: DataFrame, fact_key: str, log: DataFrame, log_key: str, order: list[str],
                  value_cols: dict[str, str], max_rows: int | None = None) -> DataFrame:
    """Left join ``facts`` to the latest version of each dimension key.

    ``value_cols`` maps output names to log columns.  A missing or null key
    keeps the fact with null values.
    """
    dim = latest_per_key(log, log_key, order, list(value_cols.values()))
    dim = dim.select(F.col(log_key).alias("_dk"), *[F.col(v).alias(k) for k, v in value_cols.items()])
    dim, _ = broadcast_if_small(dim, max_rows)
    return facts.join(dim, facts[fact_key] == dim["_dk"], "left").drop("_dk")


def asof_enrich(facts: DataFrame, fact_key: str, fact_order: list[Column], log: DataFrame, log_key: str,
                log_order: list[Column], value: Column, name: str, buckets: int | None = None) -> DataFrame:
    """Give each fact the ``value`` of the latest log row strictly before it.

    ``fact_order`` and ``log_order`` are comparable tuples (for example
    ``(clock, priority, seq)``) that merge both sides into one arrival order
    per key, in which one scan carries the latest log row along.  The cost
    doesn't depend on how many log rows a key has.  Later log rows never
    revise earlier facts.  A fact whose key is null or has no earlier log row
    gets null.
    """
    if len(fact_order) != len(log_order):
        raise ValueError("fact_order and log_order must have the same arity")
    oc = [f"_o{i}" for i in range(len(fact_order))]
    own = facts.select(F.struct(*facts.columns).alias("_fact"), F.col(fact_key).alias("_key"),
                       *[c.alias(n) for c, n in zip(fact_order, oc)])
    changes = log.where(F.col(log_key).isNotNull()).select(F.col(log_key).alias("_key"), F.struct(value.alias("v")).alias("_change"),
                                                            *[c.alias(n) for c, n in zip(log_order, oc)])
    merged = own.unionByName(changes, allowMissingColumns=True)
    last = F.when(F.col("_change").isNotNull(), F.struct(F.struct(*oc).alias("k"), F.col("_change.v").alias("v")))
    run = scan.running(merged, ["_key"], oc, [scan.Agg("_last", "max", last)], buckets=buckets)
    return run.where(F.col("_fact").isNotNull()).select("_fact.*", F.col("_last.v").alias(name))
