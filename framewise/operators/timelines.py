"""Timelines: what was in force at a moment, and how much time work covered.

A value in a timeline holds until the next sample, and a busy thread's slices
nest and overlap, so both need rows to be seen in time order.  Ordering a
whole trace in one task would not scale to long recordings.  These operators
order rows within short stretches of time only and carry what crosses a
stretch's edge over through a table with one row per stretch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewise.operators.intervals import DEFAULT_BUCKET_NS, bucket_of, explode_span

STRETCH_NS = 1_000_000_000


def with_neighbour(df: DataFrame, group: Sequence[str], order: Sequence[str], stretch: Column,
                   values: Sequence[str], out: str, ahead: bool = False) -> DataFrame:
    """Each distinct row with ``values`` of the row before it (or after it,
    with ``ahead``) in its group, as the struct ``out``; NULL at the end.

    ``order`` names the sort columns, ascending.  ``stretch`` must not decrease along it;
    only rows of one group and stretch meet in a task.  Rows whose group or
    stretch is NULL have no place in the order and are dropped.
    """
    s = "_stretch"
    parts = [*group, s]
    placed = df.withColumn(s, stretch)
    for c in parts:
        placed = placed.filter(F.col(c).isNotNull())
    # Both uses below have this same plan, so Spark shuffles the rows once.
    staged = placed.repartition(*parts).distinct()
    step, outermost = (F.lead, F.min_by) if ahead else (F.lag, F.max_by)
    near = step(F.struct(*values)).over(Window.partitionBy(*parts).orderBy(*order))
    edges = staged.groupBy(*parts).agg(outermost(F.struct(*values), F.struct(*order)).alias("_edge"))
    carried = edges.select(*parts, step("_edge").over(Window.partitionBy(*group).orderBy(s)).alias("_carried"))
    return (staged.withColumn("_near", near).join(carried, parts)
            .withColumn(out, F.coalesce("_near", "_carried")).drop(s, "_near", "_carried"))


def best_beyond(df: DataFrame, group: Sequence[str], order: Sequence[str], stretch: Column,
                value: str, out: str, ahead: bool = False) -> DataFrame:
    """Each distinct row with the highest ``value`` of all rows before it in
    its group (with ``ahead``: the lowest of all rows after it) as ``out``.

    NULL values don't count; where no other is left, ``out`` is NULL.  ``order`` and
    ``stretch`` are as for ``with_neighbour``.
    """
    s = "_stretch"
    parts = [*group, s]
    placed = df.withColumn(s, stretch)
    for c in parts:
        placed = placed.filter(F.col(c).isNotNull())
    staged = placed.repartition(*parts).distinct()
    best, better = (F.min, F.least) if ahead else (F.max, F.greatest)

    def passed(keys, columns):
        ordered = [F.col(c).desc() if ahead else F.col(c).asc() for c in columns]
        return Window.partitionBy(*keys).orderBy(*ordered).rowsBetween(Window.unboundedPreceding, -1)

    totals = staged.groupBy(*parts).agg(best(value).alias("_best"))
    carried = totals.select(*parts, best("_best").over(passed(group, [s])).alias("_carried"))
    return (staged.withColumn("_near", best(value).over(passed(parts, order))).join(carried, parts)
            .withColumn(out, better("_near", "_carried")).drop(s, "_near", "_carried"))


def held_values(samples: DataFrame, on: Sequence[str], stretch_ns: int = STRETCH_NS) -> DataFrame:
    """Samples (``on``, id, ts, value) with ``until``, the start of the next
    sample of the same ``on``; NULL for the last.  Of samples taken at one
    moment, only that with the highest id holds for any time."""
    rows = with_neighbour(samples.select(*on, "id", "ts", "value"), on, ["ts", "id"],
                          bucket_of("ts", stretch_ns), ["ts"], "_next", ahead=True)
    return rows.select(*on, "id", "ts", "value", F.col("_next.ts").alias("until"))


def integrate_samples(spans: DataFrame, samples: DataFrame, ends: DataFrame, on: Sequence[str],
                      bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Split spans into short pieces and integrate the sampled value over each.

    ``spans`` has ``on``, ``start`` and ``end`` (exclusive) and any further
    columns; ``samples`` has ``on``, id, ts and value.  ``ends`` gives, per
    trace, the ``last_end`` up to which the last sample holds: that of the
    latest span or later.  Returns the spans' columns, ``start`` and ``end`` now being those of a piece, with ``known_ns``
    (its time at or after the first sample) and ``integral`` (value times ns
    over that time).  The pieces of a span add up to it, also where no value
    is known.

    The samples in force during each time bucket meet in one row, so every piece
    joins exactly one row.
    """
    held = (held_values(samples, on).join(ends, "trace_id")
            .withColumn("until", F.least("until", "last_end")).where("until > ts"))
    steps = (explode_span(held, "ts", F.col("until") - 1, bucket_ns)
             .groupBy(*on, "_b").agg(F.collect_list(F.struct("ts", "until", "value")).alias("_steps")))
    pieces = clip_to_buckets(spans, bucket_ns)

    def total(weight):
        def add(sum_, step):
            covered = F.least(step["until"], F.col("end")) - F.greatest(step["ts"], F.col("start"))
            return sum_ + F.when(covered > 0, covered * weight(step)).otherwise(0)
        return add

    held_over = F.coalesce("_steps", F.array().cast("array<struct<ts:long,until:long,value:double>>"))
    return (pieces.join(steps, [*on, "_b"], "left")
            .withColumn("known_ns", F.aggregate(held_over, F.lit(0).cast("long"), total(lambda s: F.lit(1))))
            .withColumn("integral", F.aggregate(held_over, F.lit(0.0), total(lambda s: s["value"])))
            .drop("_b", "_steps"))


def clip_to_buckets(spans: DataFrame, bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Cut spans (``start``, ``end`` exclusive, not empty) at the time buckets' edges; ``_b`` is the bucket."""
    cut = explode_span(spans, "start", F.col("end") - 1, bucket_ns)
    edge = F.col("_b") * F.lit(bucket_ns)
    return cut.withColumn("start", F.greatest("start", edge)).withColumn("end", F.least("end", edge + bucket_ns))


def uncovered_from(keys: Sequence[str]) -> Column:
    """Where the part of a piece (``start``, ``end``) begins that no earlier
    piece of the same ``keys`` covers; at or after ``end`` if nothing is left."""
    earlier = Window.partitionBy(*keys).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    return F.greatest("start", F.max("end").over(earlier))


def _work_apart(work: DataFrame, on: Sequence[str], bucket_ns: int) -> DataFrame:
    """Work cut at the buckets' edges into pieces that don't overlap others of their kind."""
    pieces = clip_to_buckets(work.select(*on, "kind", "start", "end"), bucket_ns).repartition(*on, "_b")
    return (pieces.withColumn("from", uncovered_from([*on, "_b", "kind"]))
            .where(F.col("from") < F.col("end"))
            .select(*on, "_b", "kind", F.col("from").alias("w_start"), F.col("end").alias("w_end")))


def covered_time(spans: DataFrame, work: DataFrame, on: Sequence[str], kinds: Sequence[str],
                 bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """How much of each span was covered by work of each kind, in ns.

    ``spans`` holds distinct rows with ``on``, ``start``, ``end`` (exclusive)
    and columns that name the span; ``work`` has ``on``, ``kind``, ``start``
    and ``end``.  Time under several pieces of work of one kind, nested,
    parallel or repeated, counts once.  Returns the spans with one column per
    kind, 0 where there was none.

    Within a time bucket, work is first reduced to pieces that don't overlap:
    each keeps only what lies after all earlier ones.  Then overlaps just add up.
    """
    apart = _work_apart(work, on, bucket_ns)
    asked = explode_span(spans, "start", F.col("end") - 1, bucket_ns)
    overlap = F.greatest(F.least("end", "w_end") - F.greatest("start", "w_start"), F.lit(0))
    totals = [F.coalesce(F.sum(F.when(F.col("kind") == k, overlap)), F.lit(0)).cast("long").alias(k) for k in kinds]
    return asked.join(apart, [*on, "_b"], "left").groupBy(*spans.columns).agg(*totals)


def time_by_kind(spans: DataFrame, work: DataFrame, on: Sequence[str],
                 bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Like ``covered_time``, for any number of kinds: one row per span and
    kind of work in it, with ``kind`` and the time covered as ``ns``."""
    asked = explode_span(spans, "start", F.col("end") - 1, bucket_ns)
    overlap = F.least("end", "w_end") - F.greatest("start", "w_start")
    return (asked.join(_work_apart(work, on, bucket_ns), [*on, "_b"]).withColumn("_ns", overlap).where("_ns > 0")
            .groupBy(*spans.columns, "kind").agg(F.sum("_ns").alias("ns")))
