"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a vertex to the smallest vertex near it."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie a vertex and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(lowest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``vertex, component`` for every vertex that is not the smallest of its component.

    ``edges`` has the columns ``a`` and ``b``, numbers or texts.  Alternates the two star
    operations until every vertex points straight at the smallest vertex of
    its component; each round is written to the shared folder, and the number
    of rounds grows with the logarithm of the longest chain.
    """
    current = stage(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                    "edges")
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = current.select(mark).first()
    while before[0][0]:
        current = stage(_small_star(_large_star(current)), "edges")
        after = current.select(mark).first()
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
