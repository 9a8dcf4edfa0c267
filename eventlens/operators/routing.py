"""Routing, unions and table layout.

* ``route`` evaluates a tag per row once and hands back one DataFrame per
  tag, each with its own projection (side outputs of different shapes).
  Written together with ``write_labelled`` the input is scanned once.
* ``tagged_union`` merges inputs of different shapes into one table with a
  source tag (connected streams without matching).
* The ``bucket_*`` functions compute a layout bucket per row.  Physical
  partition ids are not portable across jobs, so the bucket is a column whose
  invariants (rows kept, keys together, balance) can be checked and which a
  writer uses with ``partitionBy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import scan


def route(df: DataFrame, tag: Column, branches: dict[str, list[Column]]) -> dict[str, DataFrame]:
    """Split ``df`` by ``tag``; each branch keeps rows with that tag value and
    projects its own columns.  Rows whose tag is null or unlisted go nowhere."""
    tagged = df.withColumn("_tag", tag)
    return {name: tagged.where(F.col("_tag") == F.lit(name)).select(*cols)
            for name, cols in branches.items()}


def tagged_union(parts: dict[str, DataFrame], tag: str = "side") -> DataFrame:
    """Union inputs by column name with a tag column naming the source;
    columns an input lacks are null."""
    out = None
    for name, df in parts.items():
        t = df.select(F.lit(name).alias(tag), *df.columns)
        out = t if out is None else out.unionByName(t, allowMissingColumns=True)
    return out


def bucket_by_key(keys: list[str], n: int) -> Column:
    """Hash bucket of ``keys`` in ``[0, n)``: equal keys share a bucket, and
    the bucket depends only on the key and ``n``."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(n)).cast("int")


def bucket_random(row_id: str, n: int, seed: int) -> Column:
    """Pseudo-random bucket from a row id and a seed; identical on retry."""
    return F.pmod(F.xxhash64(F.col(row_id), F.lit(seed)), F.lit(n)).cast("int")


def bucket_round_robin(df: DataFrame, order: list[str], n: int, name: str = "bucket",
                       buckets: int | None = None) -> DataFrame:
    """Round-robin buckets: the i-th row in ``order`` goes to ``i mod n``.

    Bucket sizes differ by at most one row however skewed the keys are.
    The row index comes from the skew-safe scan, so no task numbers all rows.
    """
    numbered = scan.row_number(df, [], order, "_i", buckets=buckets)
    return numbered.withColumn(name, F.pmod(F.col("_i") - 1, F.lit(n)).cast("int")).drop("_i")


def bucket_whole_number_mod(col: str, n: int) -> Column:
    """``int(col) mod n`` for whole-number text; any other value fails the job."""
    c = F.col(col)
    ok = c.rlike(r"^[+-]?[0-9]+$")
    value = c.cast("decimal(38,0)")
    return F.when(ok, F.pmod(value, F.lit(n)).cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("not a whole number: "), F.coalesce(c, F.lit("null")))).cast("int"))


def route_tags(df: DataFrame, tags: Column, branches: dict[str, list[Column]]) -> dict[str, DataFrame]:
    """Route by a list of tags per row: a row goes to every branch whose name
    is among its tags (split-and-select)."""
    tagged = df.withColumn("_tags", tags)
    return {name: tagged.where(F.array_contains(F.col("_tags"), F.lit(name))).select(*cols)
            for name, cols in branches.items()}
