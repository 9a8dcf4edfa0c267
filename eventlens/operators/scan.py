"""Ordered running aggregates ("scans") that stay parallel on hot keys.

Most stream programs in this library emit one output per input row computed
from everything the row's key has seen so far: the latest row, a running
count, the previous row, the largest time seen before it.  In a table that is
a window with a ``rowsBetween(unboundedPreceding, 0)`` frame, and Spark runs
each window partition in one task.  A key that holds a third of all rows
would then be sorted and scanned by a single task.

``running`` avoids that with a two-level scan:

1. Rows are cut into ``n`` ranges of the first order column (boundaries from
   a distributed quantile sketch), so each *cell* ``(keys, range)`` holds at
   most about ``rows / n`` rows, however skewed the keys are.
2. Each cell is scanned with an ordinary window partitioned by
   ``(keys, range)``.
3. Every cell is also summarised into one row; a window over that small table
   (partitioned by the keys, ordered by range) gives each cell the combined
   aggregate of all earlier cells of its key.  The summary is joined back on
   ``(keys, range)`` and merged with the in-cell result.

Every aggregate is one of count, sum, min or max.  "Latest row", "first row"
and "previous row" are min or max over a struct whose leading fields are the
ordering, which Spark compares field by field, so the same four combiners
serve all of them.

When the input is small (fewer than ``rowsPerBucket`` rows) step 1 picks a
single range and the plan is the plain keyed window.  Otherwise only hot
keys (more rows than one range holds; at most as many as there are ranges)
take the two-level path; the other keys stay plain window partitions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS_CONF = "eventlens.scan.buckets"
ROWS_PER_BUCKET_CONF = "eventlens.scan.rowsPerBucket"
MAX_BUCKETS_CONF = "eventlens.scan.maxBuckets"
DEFAULT_ROWS_PER_BUCKET = 2_000_000
DEFAULT_MAX_BUCKETS = 4096

_KINDS = ("count", "sum", "min", "max")


@dataclass(frozen=True)
class Agg:
    """One running aggregate.

    ``kind`` is count, sum, min or max of ``expr``.  ``inclusive`` selects the
    frame: the current row and everything before it, or only the rows before.
    """

    name: str
    kind: str
    expr: Column = field(compare=False)
    inclusive: bool = True

    def __post_init__(self):
        if self.kind not in _KINDS:
            raise ValueError(f"unknown aggregate kind {self.kind!r}")


def count(name: str, expr: Column | None = None, inclusive: bool = True) -> Agg:
    """Running number of rows (or of non-null ``expr``)."""
    return Agg(name, "count", F.lit(1) if expr is None else expr, inclusive)


def total(name: str, expr: Column, inclusive: bool = True) -> Agg:
    return Agg(name, "sum", expr, inclusive)


def smallest(name: str, expr: Column, inclusive: bool = True) -> Agg:
    return Agg(name, "min", expr, inclusive)


def largest(name: str, expr: Column, inclusive: bool = True) -> Agg:
    return Agg(name, "max", expr, inclusive)


def latest_by(name: str, by: list[Column], value: Column, inclusive: bool = True) -> Agg:
    """The ``value`` of the row that is greatest by ``by`` (lexicographic).

    The result is a struct ``{k: struct(by...), v: value}``; read ``.v``.
    """
    return Agg(name, "max", F.struct(F.struct(*by).alias("k"), value.alias("v")), inclusive)


def earliest_by(name: str, by: list[Column], value: Column, inclusive: bool = True) -> Agg:
    """The ``value`` of the row that is smallest by ``by``; read ``.v``."""
    return Agg(name, "min", F.struct(F.struct(*by).alias("k"), value.alias("v")), inclusive)


def previous(name: str, order: list[str], value: Column) -> Agg:
    """The row immediately before the current one in scan order; read ``.v``.

    Null when there is none.  ``value`` may itself be null; it is wrapped so
    that "no previous row" and "previous value is null" stay distinct.
    """
    return latest_by(name, [F.col(c) for c in order], F.struct(value.alias("x")), inclusive=False)


# --------------------------------------------------------------------------
# Range boundaries


def _numeric(col: Column, dtype: T.DataType) -> Column | None:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(col.cast("timestamp")).cast("double")
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                          T.FloatType, T.DoubleType, T.DecimalType)):
        return col.cast("double")
    if isinstance(dtype, T.DateType):
        return F.unix_date(col).cast("double")
    return None


@dataclass(frozen=True)
class Ranges:
    """Order ranges for scans: boundaries of the first order column.

    Any sorted boundaries give correct scans; good ones give balanced cells.
    Plan them once per operator and pass them to every scan over the same
    order column, so the sketch pass is not repeated.  When planned for
    ``keys``, ``hot`` lists the keys with more rows than one range holds;
    only those are split, every other key stays a plain window partition.
    """

    column: str
    bounds: tuple = ()
    keys: tuple = ()
    hot: tuple | None = None      # keys whose rows exceed one range; None: split every key

    @property
    def n(self) -> int:
        return len(self.bounds) + 1


def _conf_int(spark, key: str, default: int) -> int:
    return int(spark.conf.get(key, str(default)))


def _thin(values: list, n: int) -> tuple:
    """About ``n - 1`` distinct boundaries taken evenly from sorted ``values``."""
    if n <= 1 or not values:
        return ()
    step = len(values) / n
    picked = [values[min(len(values) - 1, int(round(step * i)))] for i in range(1, n)]
    out = []
    for v in picked:
        if not out or v != out[-1]:
            out.append(v)
    return tuple(out)


def _hot_keys(df: DataFrame, keys: list[str], threshold: int, cap: int) -> tuple | None:
    """Keys with more than ``threshold`` rows (at most ``cap`` of them, which
    bounds what reaches the driver); None when there are more than ``cap``."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    hot = counts.where(F.col("_n") > threshold).select(*keys).limit(cap + 1).collect()
    return None if len(hot) > cap else tuple(tuple(r) for r in hot)


def plan_ranges(df: DataFrame, column: str, buckets: int | None = None,
                keys: list[str] | None = None) -> Ranges:
    """Boundaries cutting ``column`` into about ``n`` ranges of equal row count.

    ``n`` is ``buckets`` when given, else ``eventlens.scan.buckets`` when set,
    else one range per ``eventlens.scan.rowsPerBucket`` rows (at most
    ``eventlens.scan.maxBuckets``), found with a count that reads no columns.
    Only when more than one range is needed does a second pass compute the
    boundaries: ``percentile_approx`` for numeric and time columns (only the
    ``n - 1`` values reach the driver), a bounded ordered sample otherwise.
    """
    spark = df.sparkSession
    per = max(_conf_int(spark, ROWS_PER_BUCKET_CONF, DEFAULT_ROWS_PER_BUCKET), 1)
    cap = max(_conf_int(spark, MAX_BUCKETS_CONF, DEFAULT_MAX_BUCKETS), 1)
    fixed = buckets if buckets is not None else spark.conf.get(BUCKETS_CONF, None)
    rows = None
    if fixed is not None:
        n = max(1, min(cap, int(fixed)))
    else:
        rows = df.count()
        n = max(1, min(cap, math.ceil(rows / per)))
    if n <= 1:
        return Ranges(column)
    hot = None
    if keys:
        rows = df.count() if rows is None else rows
        hot = _hot_keys(df, list(keys), max(1, math.ceil(rows / n)), n)
    num = _numeric(F.col(column), df.schema[column].dataType)
    if num is not None:
        probs = [i / n for i in range(1, n)]
        qs = df.where(num.isNotNull()).agg(F.percentile_approx(num, probs, max(10_000, 4 * n)).alias("q")) \
            .first()["q"] or []
        return Ranges(column, tuple(sorted(set(qs))), tuple(keys or ()), hot)
    rows = df.count() if rows is None else rows
    frac = min(1.0, 32.0 * n / max(rows, 1))
    sample = [r["_q"] for r in (df.select(F.col(column).alias("_q")).where(F.col("_q").isNotNull())
                                .sample(False, frac, seed=17).orderBy("_q").collect())]
    return Ranges(column, _thin(sample, n), tuple(keys or ()), hot)


def resolve_buckets(df: DataFrame, buckets, column: str | None = None, keys: list[str] | None = None):
    """Plan order ranges once for an operator that chains several scans.

    With ``column`` it returns :class:`Ranges` for that order column, which
    every scan ordered by it reuses; without, the number of ranges.
    """
    if isinstance(buckets, Ranges):
        return buckets
    if column is not None:
        return plan_ranges(df, column, buckets, keys)
    if buckets is not None:
        return max(1, int(buckets))
    spark = df.sparkSession
    fixed = spark.conf.get(BUCKETS_CONF, None)
    if fixed:
        return max(1, int(fixed))
    per = max(_conf_int(spark, ROWS_PER_BUCKET_CONF, DEFAULT_ROWS_PER_BUCKET), 1)
    cap = max(_conf_int(spark, MAX_BUCKETS_CONF, DEFAULT_MAX_BUCKETS), 1)
    return max(1, min(cap, math.ceil(df.count() / per)))


def range_bucket(ranges: Ranges, df: DataFrame) -> Column:
    """An integer column numbering the range of each row; non-decreasing in
    the order column, so ranges in number order preserve the order."""
    if not ranges.bounds:
        return F.lit(0)
    num = _numeric(F.col(ranges.column), df.schema[ranges.column].dataType)
    return _search(list(ranges.bounds), num if num is not None else F.col(ranges.column))


def _search(bounds: list, x: Column) -> Column:
    """Number of values in sorted ``bounds`` that are <= ``x``.

    Written as a balanced tree of comparisons against scalar literals, so each
    row does log2(len(bounds)) comparisons inside generated code; nulls go to 0.
    """
    def node(lo: int, hi: int) -> Column:
        # the answer lies in [lo, hi]; test whether bounds[mid - 1] <= x
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(F.lit(bounds[mid - 1]) <= x, node(mid, hi)).otherwise(node(lo, mid - 1))
    return F.when(x.isNull(), F.lit(0)).otherwise(node(0, len(bounds)))


# --------------------------------------------------------------------------
# The scan


def _frame(w, inclusive: bool):
    return w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


def _window_agg(a: Agg, w) -> Column:
    f = {"count": F.count, "sum": F.sum, "min": F.min, "max": F.max}[a.kind]
    return f(a.expr).over(_frame(w, a.inclusive))


def _partial(a: Agg) -> Column:
    f = {"count": F.count, "sum": F.sum, "min": F.min, "max": F.max}[a.kind]
    return f(a.expr)


def _carry(a: Agg, col: str, w) -> Column:
    f = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}[a.kind]
    return f(F.col(col)).over(w)


def _merge(a: Agg, carry: Column, local: Column) -> Column:
    if a.kind == "count":
        return (F.coalesce(carry, F.lit(0)) + local).cast("bigint")
    if a.kind == "sum":
        return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)
    if a.kind == "min":
        return F.least(carry, local)
    return F.greatest(carry, local)


def running(df: DataFrame, keys: list[str], order: list[str], aggs: list[Agg],
            buckets: "int | Ranges | None" = None) -> DataFrame:
    """Add one column per ``Agg``: its value over the key's rows up to each row.

    ``order`` must be a total order within each key (end it with a unique
    column).  ``buckets`` is planned :class:`Ranges` (reused when they are for
    ``order[0]``), a number of ranges, or None to plan from the row count
    (one range per ``eventlens.scan.rowsPerBucket`` rows, at most
    ``eventlens.scan.maxBuckets``).
    """
    keys, order = list(keys), list(order)
    if isinstance(buckets, Ranges) and buckets.column == order[0]:
        ranges = buckets
    else:
        n = buckets.n if isinstance(buckets, Ranges) else buckets
        ranges = plan_ranges(df, order[0], n, keys)
    if ranges.n <= 1 or (keys and ranges.keys == tuple(keys) and ranges.hot == ()):
        return _plain(df, keys, order, aggs)
    if keys and ranges.keys == tuple(keys) and ranges.hot is not None:
        # split the hot keys only; every other key is one plain window partition
        spark = df.sparkSession
        hot = spark.createDataFrame(list(ranges.hot), df.select(*keys).schema)
        hk = [f"_hk{j}" for j in range(len(keys))]
        hot = hot.select(*[F.col(k).alias(a) for k, a in zip(keys, hk)], F.lit(True).alias("_hot"))
        cond = [df[k].eqNullSafe(hot[a]) for k, a in zip(keys, hk)]
        flagged = df.join(F.broadcast(hot), cond, "left").drop(*hk)
        cold = flagged.where(F.col("_hot").isNull()).drop("_hot")
        warm = flagged.where(F.col("_hot").isNotNull()).drop("_hot")
        return _plain(cold, keys, order, aggs).unionByName(
            _split(warm, keys, order, aggs, replace(ranges, hot=None)))
    return _split(df, keys, order, aggs, ranges)


def _plain(df: DataFrame, keys: list[str], order: list[str], aggs: list[Agg]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    return df.select("*", *[_window_agg(a, w).alias(a.name) for a in aggs])


def _split(df: DataFrame, keys: list[str], order: list[str], aggs: list[Agg], ranges: Ranges) -> DataFrame:
    """The two-level scan over order ranges (see the module notes)."""
    # Null-safe key columns (value filled, plus an is-null flag) partition the
    # cell window and key the carry join alike, so the join reuses the
    # window's partitioning instead of shuffling the rows a second time.
    d = df.withColumn("_ob", range_bucket(ranges, df))
    part = []
    for j, k in enumerate(keys):
        d = d.withColumn(f"_nk{j}", _filled(F.col(k), df.schema[k].dataType)) \
             .withColumn(f"_nn{j}", F.col(k).isNull())
        part += [f"_nk{j}", f"_nn{j}"]
    cell = d.groupBy(*part, "_ob").agg(*[_partial(a).alias(f"_p{i}") for i, a in enumerate(aggs)])
    wc = Window.partitionBy(*part).orderBy("_ob") if part else Window.orderBy("_ob")
    wc = wc.rowsBetween(Window.unboundedPreceding, -1)
    carry = cell.select(*[F.col(c).alias(f"_c{c}") for c in part], F.col("_ob").alias("_cb"),
                        *[_carry(a, f"_p{i}", wc).alias(f"_c{i}") for i, a in enumerate(aggs)])
    wl = Window.partitionBy(*part, "_ob").orderBy(*order)
    local = d.select("*", *[_window_agg(a, wl).alias(f"_l{i}") for i, a in enumerate(aggs)])
    cond = [local[c] == carry[f"_c{c}"] for c in part] + [local["_ob"] == carry["_cb"]]
    joined = local.join(carry, cond, "left")
    return joined.select(*[local[c] for c in df.columns],
                         *[_merge(a, F.col(f"_c{i}"), F.col(f"_l{i}")).alias(a.name)
                           for i, a in enumerate(aggs)])


def _filled(c: Column, dtype: T.DataType) -> Column:
    """``c`` with nulls replaced by a fixed value of its type (paired with an
    is-null flag, this keys nulls as their own group with plain equality)."""
    if isinstance(dtype, T.StringType):
        return F.coalesce(c, F.lit(""))
    if isinstance(dtype, T.BooleanType):
        return F.coalesce(c, F.lit(False))
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                          T.DecimalType)):
        return F.coalesce(c, F.lit(0).cast(dtype))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return F.coalesce(c, F.lit(0).cast("timestamp").cast(dtype))
    return F.coalesce(c.cast("string"), F.lit(""))


def row_number(df: DataFrame, keys: list[str], order: list[str], name: str = "rn",
               buckets: int | None = None) -> DataFrame:
    """1-based position of each row within its key, in ``order``."""
    return running(df, keys, order, [count(name)], buckets=buckets)
