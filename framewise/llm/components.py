"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.llm.common import discard, written


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Smallest reachable node for every node that has an edge.

    Alternates two steps until nothing changes: link each node's larger
    neighbours to its smallest neighbour, then its smaller ones.  Both keep
    the components and shorten every path, so the number of passes grows with
    the logarithm of the longest chain and no pass makes more edges than the
    last.  Each pass is written, so a lost executor costs one pass.

    Returns ``node`` and ``component``.  Nulls and loops link nothing.
    """
    now = written(edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
                  .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") != F.col("v")))
                  .distinct(), "edges")
    seen = None
    while (mark := _mark(now)) != seen:
        seen = mark
        before, now = now, written(_small_star(_large_star(now)), "edges")
        discard(before)
    return now.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.join(least, "u").where("v > u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()
