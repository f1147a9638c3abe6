"""Per-trace ranking: bounded top-k and unbounded numbering.

Both number rows per group (normally ``trace_id``) in a total order that ends
with the row key, so the numbering is deterministic.

``top_k`` keeps the first k rows per group.  It uses ``dense_rank`` on rows
that may still hold exact repeated copies: copies share every value, so they
share a rank, and distinct rows get distinct ranks.  Spark applies the limit
per task before the shuffle (a partial ``WindowGroupLimit``), so a trace that
holds a large share of all rows sends only k candidates per task across the
network, and the repeated copies are removed from that small remainder.

``number_rows`` numbers every row with no limit.  Putting a whole trace in one
window partition would load one task with that trace, so rows are first
spread over ``(group, bucket)`` partitions, where the bucket is a coarse,
monotone function of the sort key (a time second, a duration step).  Each
bucket is numbered locally, bucket sizes are summed into offsets over the
(small) per-bucket counts, and the offset is added back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int | None,
          key: Sequence[str], rank_col: str = "rank") -> DataFrame:
    """First ``k`` distinct rows per group by ``order`` (which must end in
    the key), numbered 1..k in ``rank_col``; ``k=None`` keeps all."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.dense_rank().over(w).cast("int"))
    if k is not None:
        ranked = ranked.filter(F.col(rank_col) <= F.lit(k))
    # Copies share every value, the rank included, so distinct() keeps one.
    return ranked.distinct()


def global_top_k(df: DataFrame, order: Sequence[Column], k: int, key: Sequence[str],
                 rank_col: str = "rank") -> DataFrame:
    """First ``k`` distinct rows over the whole input, numbered 1..k.

    Each task keeps its own best k (a partial limit), and only those reach
    the single final ranking step, so it handles at most k rows per task.
    """
    w = Window.orderBy(*order)
    ranked = (df.withColumn(rank_col, F.dense_rank().over(w).cast("int"))
              .filter(F.col(rank_col) <= F.lit(k)))
    return ranked.distinct()


def number_rows(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                bucket: Column, key: Sequence[str], rank_col: str = "rank") -> DataFrame:
    """Number every distinct row per group by ``order`` with no limit.

    ``bucket`` must not decrease along ``order`` within a group.  Repeated
    copies are removed in the same shuffle that groups rows by bucket.  Rows
    whose group or bucket is NULL have no place in the order and are dropped.
    """
    b = "_bucket"
    parts = [*group, b]
    # The join below would add these filters to one side only.  With them here
    # both sides have equal plans, and Spark computes and shuffles the rows once.
    placed = df.withColumn(b, bucket)
    for c in parts:
        placed = placed.filter(F.col(c).isNotNull())
    staged = (placed
              .repartition(*[F.col(c) for c in parts])
              .distinct())
    local = staged.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*parts).orderBy(*order)))
    sizes = local.groupBy(*parts).agg(F.max("_local").alias("_size"))
    before = Window.partitionBy(*group).orderBy(b).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select(*parts, F.coalesce(F.sum("_size").over(before),
                                              F.lit(0)).alias("_offset"))
    return (local.join(offsets, parts, "inner")
            .withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop(b, "_local", "_offset"))


def rank_all(df: DataFrame, group: Sequence[str], order: Sequence[Column],
             rank_col: str = "rank") -> DataFrame:
    """Number rows of a small, already distinct result per group (for
    aggregated outputs whose groups are bounded by a vocabulary)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int"))
