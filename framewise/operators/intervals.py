"""Interval joins: nesting of slices and overlaps between frames and work.

Spark has no interval join, and an equi-join on the track alone compares
every parent with every child of a busy track (quadratic for the main thread
of a long trace).  These joins add a time bucket to the equality key: an
interval is exploded over the fixed-width buckets it spans, and a point (a
child's start, a sample) takes the bucket it falls in.  Each key then holds
only the intervals of one track in one bucket, a number bounded by how many
slices fit in ``bucket_ns``, whatever the trace length.  The exact range test
stays as the join's residual condition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewise.model import TraceSet
from framewise.operators.joins import join_slices_thread
from framewise.session import scratch_path

DEFAULT_BUCKET_NS = 50_000_000  # 50 ms: a few frames or top-level slices per track


def explode_span(df: DataFrame, start: str, end_incl, bucket_ns: int,
                  out: str = "_b") -> DataFrame:
    """One row per bucket that ``[start, end_incl]`` touches."""
    first = F.call_function("div", F.col(start), F.lit(bucket_ns))
    last = F.call_function("div", end_incl, F.lit(bucket_ns))
    return df.withColumn(out, F.explode(F.sequence(first, last)))


def bucket_of(col: str, bucket_ns: int):
    return F.call_function("div", F.col(col), F.lit(bucket_ns))


def child_pairs(parents: DataFrame, children: DataFrame, longer_than_ns: int = 50_000,
                bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Pairs (parent, direct child) on one track where the child starts
    strictly inside the parent and lasts over ``longer_than_ns``.

    ``parents``: trace_id, parent_id, track_id, depth, ts, dur.
    ``children``: trace_id, id, track_id, depth, ts, dur, name.
    The child's end is not checked.  Open parents (``dur = -1``) have no
    children.  Rows may repeat when the inputs held repeated rows.
    """
    p = (parents.filter(F.col("dur") > 0)
         .select("trace_id", "parent_id", "track_id",
                 (F.col("depth") + 1).alias("child_depth"),
                 F.col("ts").alias("p_ts"), F.col("dur").alias("p_dur")))
    p = explode_span(p, "p_ts", F.col("p_ts") + F.col("p_dur") - 1, bucket_ns)
    c = (children.filter(F.col("dur") > F.lit(longer_than_ns))
         .select("trace_id", "track_id", F.col("depth").alias("child_depth"),
                 F.col("id").alias("child_id"), F.col("name").alias("child_name"),
                 F.col("ts").alias("child_ts"), F.col("dur").alias("child_dur"))
         .withColumn("_b", bucket_of("child_ts", bucket_ns)))
    inside = ((F.col("child_ts") > F.col("p_ts"))
              & (F.col("child_ts") < F.col("p_ts") + F.col("p_dur")))
    return (p.join(c, ["trace_id", "track_id", "child_depth", "_b"], "inner")
            .filter(inside)
            .select("trace_id", "parent_id", "child_id", "child_name", "child_ts",
                    "child_dur"))


def _slice_rows(t: TraceSet) -> DataFrame:
    return t.slice.select("trace_id", "id", "track_id", "depth", "ts", "dur", "name")


def child_slices(t: TraceSet, parents: DataFrame | None = None,
                 longer_than_ns: int = 50_000,
                 bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Each parent slice with its direct children over a floor (left join).

    ``parents`` defaults to every slice; it needs trace_id, id, track_id,
    depth, ts and dur.  A parent with no child appears once with NULL child
    columns.  Parents are exploded over their buckets and left-joined to the
    children starting in each bucket; a window per parent then keeps the
    matches, or a single empty row for a parent matched in no bucket.
    """
    base = _slice_rows(t) if parents is None else parents
    p = base.select("trace_id", F.col("id").alias("parent_id"), "track_id",
                    (F.col("depth") + 1).alias("child_depth"),
                    F.col("ts").alias("p_ts"), F.col("dur").alias("p_dur"))
    # Open or empty parents cannot contain a child: one bucket is enough.
    span_end = F.when(F.col("p_dur") > 0, F.col("p_ts") + F.col("p_dur") - 1).otherwise(
        F.col("p_ts"))
    p = explode_span(p, "p_ts", span_end, bucket_ns)
    c = (_slice_rows(t).filter(F.col("dur") > F.lit(longer_than_ns))
         .select(F.col("trace_id").alias("c_trace"), F.col("track_id").alias("c_track"),
                 F.col("depth").alias("c_depth"), F.col("id").alias("child_id"),
                 F.col("name").alias("child_name"), F.col("ts").alias("child_ts"),
                 F.col("dur").alias("child_dur"),
                 bucket_of("ts", bucket_ns).alias("c_b")))
    cond = ((F.col("trace_id") == F.col("c_trace")) & (F.col("track_id") == F.col("c_track"))
            & (F.col("child_depth") == F.col("c_depth")) & (F.col("_b") == F.col("c_b"))
            & (F.col("p_dur") > 0) & (F.col("child_ts") > F.col("p_ts"))
            & (F.col("child_ts") < F.col("p_ts") + F.col("p_dur")))
    joined = p.join(c, cond, "left")
    per_parent = Window.partitionBy("trace_id", "parent_id")
    first_bucket = F.col("_b") == F.call_function("div", F.col("p_ts"), F.lit(bucket_ns))
    kept = (joined.withColumn("_matches", F.count("child_id").over(per_parent))
            .filter(F.col("child_id").isNotNull() | ((F.col("_matches") == 0) & first_bucket)))
    return (kept.select("trace_id", "parent_id", "child_id", "child_name", "child_ts",
                        "child_dur")
            .distinct())


def first_child(t: TraceSet, parents: DataFrame, longer_than_ns: int = 50_000,
                bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """For each parent (distinct rows with trace_id, id, track_id, depth, ts,
    dur), its earliest qualifying child (ties to the lowest id), or NULLs."""
    pairs = child_pairs(parents.withColumnRenamed("id", "parent_id"), _slice_rows(t),
                        longer_than_ns, bucket_ns)
    first = (pairs.groupBy("trace_id", "parent_id")
             .agg(F.min_by(F.struct("child_id", "child_name", "child_ts", "child_dur"),
                           F.struct("child_ts", "child_id")).alias("_c"))
             .select("trace_id", F.col("parent_id").alias("id"), "_c.*"))
    return parents.join(first, ["trace_id", "id"], "left")


def _with_open_ends(rows: DataFrame) -> DataFrame:
    """Slices with ``dur > 0``, plus open slices (``dur = -1``, still running
    when the capture stopped) given a duration reaching just past the last
    slice start on their track, so both kinds go through one bucketed join.
    """
    track_end = (rows.groupBy("trace_id", "track_id")
                 .agg((F.max("ts") + 1).alias("_end")))
    open_ = (rows.filter(F.col("dur") == -1)
             .join(track_end, ["trace_id", "track_id"], "inner")
             .withColumn("dur", F.col("_end") - F.col("ts")).drop("_end"))
    return rows.filter(F.col("dur") > 0).unionByName(open_)


def slice_parents(t: TraceSet, bucket_ns: int = DEFAULT_BUCKET_NS, keep: Sequence[str] = ()) -> DataFrame:
    """Each distinct slice with the id of its parent (NULL if none) and the
    columns ``keep``.

    The parent of a slice at depth d > 0 is, on the same track at depth
    d - 1, the latest-starting slice that starts at or before it and still
    runs at its start (an open slice runs to the end), ties to the lowest id.

    Every slice row is left-joined to the candidate parents of its time
    bucket, and one aggregation per slice picks the parent.  A slice and all
    its candidates share the join key (trace, track, parent depth, bucket),
    so grouping by that key plus the slice's own columns reuses the join's
    partitioning: no second shuffle by slice id.  Exact repeated rows need
    no separate pass: copies of a slice agree on every grouped column and
    copies of a parent give the same id.
    """
    needed = ["trace_id", "id", "track_id", "depth", "ts", "dur"]
    rows = t.slice.select(*dict.fromkeys([*needed, *keep]))
    kept = {c: f"k_{c}" for c in ("id", "depth", *keep)}
    kids = rows.select("trace_id", F.col("track_id").alias("k_track"),
                       (F.col("depth") - 1).alias("k_pdepth"), F.col("ts").alias("k_start"),
                       bucket_of("ts", bucket_ns).alias("k_b"), *[F.col(c).alias(k) for c, k in kept.items()])
    cands = (_with_open_ends(rows.select(*needed))
             .select(F.col("trace_id").alias("p_trace"), F.col("track_id").alias("p_track"),
                     F.col("depth").alias("p_depth"), F.col("id").alias("p_id"),
                     F.col("ts").alias("p_ts"), F.col("dur").alias("p_dur")))
    cands = explode_span(cands, "p_ts", F.col("p_ts") + F.col("p_dur") - 1, bucket_ns)
    inside = ((F.col("trace_id") == F.col("p_trace")) & (F.col("k_track") == F.col("p_track"))
              & (F.col("k_pdepth") == F.col("p_depth")) & (F.col("k_b") == F.col("_b"))
              & (F.col("p_ts") <= F.col("k_start"))
              & (F.col("k_start") < F.col("p_ts") + F.col("p_dur")))
    order = F.when(F.col("p_id").isNotNull(), F.struct(F.col("p_ts"), -F.col("p_id")))
    return (kids.join(cands, inside, "left")
            .groupBy("trace_id", "k_track", "k_pdepth", "k_b", *kept.values())
            .agg(F.max_by("p_id", order).alias("parent_id"))
            .select("trace_id", "parent_id", *[F.col(k).alias(c) for c, k in kept.items()]))


def carry_down(slices: DataFrame, carried: dict[str, tuple[Column, Column]], name: str) -> DataFrame:
    """Add columns whose values slices take from their parents.

    ``slices`` has trace_id, id, depth and parent_id.  ``carried`` gives for each new column its
    value at depth 0 and its value below; the latter may use the parent's new columns under the
    prefix ``up_``, which are NULL where the parent is unknown.

    This goes level by level, so the number of joins is the nesting
    depth, not the number of slices.  The slices and every level are
    written under the session's checkpoint folder (shared storage on a
    cluster), so each level's job reads only the previous level and the
    slices of its depth: the plan stays flat however deep slices nest,
    and a lost executor costs one level, not the whole chain.  The slices
    are sorted by depth within each file so the depth filter skips row groups.
    """
    spark = slices.sparkSession
    base = scratch_path(spark, name)
    slices.sortWithinPartitions("depth").write.parquet(f"{base}/slices")
    slices = spark.read.parquet(f"{base}/slices")
    max_depth = slices.agg(F.max("depth")).first()[0] or 0
    paths = []
    for depth in range(max_depth + 1):
        rows = slices.filter(F.col("depth") == depth)
        if depth:
            up = spark.read.parquet(paths[-1]).select(
                "trace_id", F.col("id").alias("parent_id"), *[F.col(c).alias(f"up_{c}") for c in carried])
            rows = rows.join(up, ["trace_id", "parent_id"], "left")
        path = f"{base}/level_{depth}"
        rows.select(*slices.columns, *[(below if depth else top).alias(c) for c, (top, below) in carried.items()]
                    ).write.parquet(path)
        paths.append(path)
    return spark.read.parquet(*paths)


def slice_ancestors(t: TraceSet, bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Each slice with its parent and its top-level (depth 0) ancestor.  A
    broken chain gives a NULL root."""
    root = {"root_id": (F.col("id"), F.col("up_root_id")), "root_name": (F.col("name"), F.col("up_root_name"))}
    return (carry_down(slice_parents(t, bucket_ns, ["name"]), root, "slice-ancestors")
            .select("trace_id", "id", "depth", "parent_id", "root_id", "root_name"))


def samples_in_intervals(samples: DataFrame, intervals: DataFrame,
                         bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Samples (trace_id, ts, ...) whose ``ts`` lies in at least one
    ``[start, end)`` interval of the same trace; each sample kept once."""
    iv = intervals.select("trace_id", F.col("start").alias("_s"), F.col("end").alias("_e"))
    iv = explode_span(iv, "_s", F.col("_e") - 1, bucket_ns)
    pts = samples.withColumn("_b", bucket_of("ts", bucket_ns))
    cond = ((pts["trace_id"] == iv["trace_id"]) & (pts["_b"] == iv["_b"])
            & (pts["ts"] >= iv["_s"]) & (pts["ts"] < iv["_e"]))
    return pts.join(iv, cond, "left_semi").drop("_b")


def overlap_pairs(left: DataFrame, right: DataFrame, on: list[str],
                  bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Left join of intervals that overlap: ``left`` and ``right`` each have
    the key columns ``on`` plus ``l_ts``/``l_dur`` and ``r_ts``/``r_dur``
    (half-open ``[ts, ts + dur)``, ``dur > 0``).

    Both sides are exploded over their buckets and a pair is kept only in
    the bucket where its overlap starts, so each overlapping pair meets
    exactly once.  Returns every left row at least once, with ``overlap_ns``
    (NULL, like the right columns, when nothing overlaps in that bucket).
    """
    lx = explode_span(left, "l_ts", F.col("l_ts") + F.col("l_dur") - 1, bucket_ns)
    rx = explode_span(right, "r_ts", F.col("r_ts") + F.col("r_dur") - 1, bucket_ns, "_rb")
    renamed = {k: f"_r_{k}" for k in on}
    for k, v in renamed.items():
        rx = rx.withColumnRenamed(k, v)
    start = F.greatest(F.col("l_ts"), F.col("r_ts"))
    cond = (F.col("_b") == F.col("_rb"))
    for k, v in renamed.items():
        cond = cond & (F.col(k) == F.col(v))
    cond = (cond & (F.col("r_ts") < F.col("l_ts") + F.col("l_dur"))
            & (F.col("r_ts") + F.col("r_dur") > F.col("l_ts"))
            & (F.col("_b") == F.call_function("div", start, F.lit(bucket_ns))))
    overlap = F.least(F.col("l_ts") + F.col("l_dur"), F.col("r_ts") + F.col("r_dur")) - start
    joined = lx.join(rx, cond, "left")
    return (joined.withColumn("overlap_ns", F.when(F.col("_rb").isNotNull(), overlap))
            .drop("_b", "_rb", *renamed.values()))


def frame_blockers(t: TraceSet, frames: DataFrame,
                   bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """For each frame (trace_id, id, upid, ts, dur, process), the main-thread
    slice of its process (depth <= 1) overlapping it most; ties go to the
    earliest slice start, then the lowest id."""
    f = frames.select("trace_id", F.col("id").alias("frame_id"), "upid",
                      F.col("ts").alias("l_ts"), F.col("dur").alias("l_dur"), "process")
    s = (join_slices_thread(t)
         .filter((F.col("is_main_thread") == 1) & (F.col("depth") <= 1)
                 & (F.col("dur") > 0) & F.col("name").isNotNull())
         .select("trace_id", "upid", F.col("id").alias("blocker_id"),
                 F.col("name").alias("blocker"), F.col("ts").alias("r_ts"),
                 F.col("dur").alias("r_dur")))
    pairs = overlap_pairs(f, s, ["trace_id", "upid"], bucket_ns)
    order = F.when(F.col("blocker_id").isNotNull(),
                   F.struct(F.col("overlap_ns"), -F.col("r_ts"), -F.col("blocker_id")))
    best = (pairs.groupBy("trace_id", "frame_id", "process", "l_dur")
            .agg(F.max_by(F.struct("blocker_id", "blocker", "overlap_ns"), order)
                 .alias("_best")))
    return best.select("trace_id", "frame_id", "process", F.col("l_dur").alias("dur"),
                       F.col("_best.blocker_id").alias("blocker_id"),
                       F.col("_best.blocker").alias("blocker"),
                       F.col("_best.overlap_ns").alias("overlap_ns"))
