"""Trace-scoped joins between facts and the entity dimensions.

Every join includes ``trace_id``: ids are local to a trace, and a join without
it would silently mix devices.  Dimensions are pre-joined among themselves
(track -> thread -> process) so a large fact table is shuffled at most once.
Mostly Spark picks the join algorithm: a dimension below the broadcast threshold is
broadcast, a larger one goes through a sort-merge join whose skewed partitions
(one long soak trace) adaptive execution splits.  Dimensions grow with the
number of traces, so no broadcast is forced.

Functions named ``join_*`` return raw joined rows, in which an exact repeated
export row still appears more than once; callers filter first and then drop
repeats by the fact's key.  The other functions return rows already made
distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewise.model import TraceSet

# Parts into which the slices of one track are dealt, by runs of 4096 ids:
# neighbours have like times and names, and compress better together.
TRACK_PARTS = 8
RUN_BITS = 12


def process_by_track(t: TraceSet) -> DataFrame:
    """process_track joined to process: one row per frame timeline track."""
    track = t.process_track.select("trace_id", F.col("id").alias("track_id"), "upid")
    proc = t.process.select("trace_id", "upid", "pid", F.col("name").alias("process"))
    return track.join(proc, ["trace_id", "upid"], "inner")


def thread_by_track(t: TraceSet, with_process: bool = True) -> DataFrame:
    """thread_track joined to thread (and process): one row per thread track."""
    track = t.thread_track.select("trace_id", F.col("id").alias("track_id"), "utid")
    thread = t.thread.select("trace_id", "utid", "tid", "upid",
                             F.col("name").alias("thread"), "is_main_thread")
    dim = track.join(thread, ["trace_id", "utid"], "inner")
    if with_process:
        proc = t.process.select("trace_id", "upid", "pid",
                                F.col("name").alias("process"))
        dim = dim.join(proc, ["trace_id", "upid"], "inner")
    return dim


def join_frames_process(t: TraceSet) -> DataFrame:
    """Actual frames with their owning process (raw; see module notes).

    The process comes through the frame's timeline track, not the frame's
    own ``upid`` column.
    """
    frames = t.actual_frame_timeline_slice.select(
        "trace_id", "id", "ts", "dur", "name", "jank_type", "jank_tag",
        "present_type", "on_time_finish", "track_id")
    return (frames.join(process_by_track(t), ["trace_id", "track_id"], "inner")
            .select("trace_id", "id", "ts", "dur", "name", "jank_type", "jank_tag",
                    "present_type", "on_time_finish", "upid", "pid", "process"))


def frames_with_process(t: TraceSet, where: Column | None = None) -> DataFrame:
    """Every actual frame whose track and process are known, with the
    process's ``upid``, ``pid`` and name as ``process``."""
    df = join_frames_process(t)
    if where is not None:
        df = df.filter(where)
    return t.dedupe(df, "trace_id", "id")


def _slice_columns(with_process: bool) -> tuple[list[str], list[str]]:
    """Columns that a joined slice takes from its own row and from its track."""
    own = ["trace_id", "id", "ts", "dur", "name", "depth", "track_id"]
    track = ["utid", "tid", "thread", "is_main_thread"]
    return own, track + (["upid", "pid", "process"] if with_process else [])


def join_slices_thread(t: TraceSet, with_process: bool = True) -> DataFrame:
    """Slices with thread (and process) through the thread track (raw)."""
    own, track = _slice_columns(with_process)
    return (t.slice.select(*own)
            .join(thread_by_track(t, with_process), ["trace_id", "track_id"], "inner")
            .select(*own, *track))


def slices_with_thread(t: TraceSet, with_process: bool = True,
                       where: Column | None = None) -> DataFrame:
    """Every slice on a known thread track, with the thread's ``utid``,
    ``tid``, name and main-thread flag, and (by default) its process.

    Repeated rows are dropped on both sides before the join, while slices are
    still narrow.  One shuffle of the slices serves that and the join.  It
    deals each track in ``TRACK_PARTS`` parts, since one track of a long trace
    can hold more slices than a task should keep in memory.
    """
    if t.distinct:
        df = join_slices_thread(t, with_process)
    else:
        own, track = _slice_columns(with_process)
        keys = ["trace_id", "track_id", "_part"]
        part = F.pmod(F.hash(F.shiftright("id", RUN_BITS)), F.lit(TRACK_PARTS)).alias("_part")
        slices = t.dedupe(t.slice.select(*own, part).repartition(*keys), "trace_id", "id")
        threads = (thread_by_track(t, with_process).select("trace_id", "track_id", *track).distinct()
                   .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(TRACK_PARTS - 1)))))
        # Threads are few beside slices: hashing them spares sorting the slices.
        df = slices.join(threads.hint("shuffle_hash"), keys, "inner").select(*own, *track)
    return df if where is None else df.filter(where)


def join_cpu_counters(t: TraceSet, name: str = "cpufreq") -> DataFrame:
    tracks = (t.cpu_counter_track.filter(F.col("name") == F.lit(name))
              .select("trace_id", F.col("id").alias("track_id"), "cpu"))
    samples = t.counter.select("trace_id", "id", "ts", "track_id", "value")
    return (samples.join(tracks, ["trace_id", "track_id"], "inner")
            .select("trace_id", "id", "ts", "cpu", "value"))


def cpu_counters(t: TraceSet, name: str = "cpufreq",
                 where: Column | None = None) -> DataFrame:
    """Samples of the CPU counter tracks with exactly this name, with their
    CPU number (``cpufreq`` values are kHz)."""
    df = join_cpu_counters(t, name)
    if where is not None:
        df = df.filter(where)
    return t.dedupe(df, "trace_id", "id")


def join_expected_actual(t: TraceSet, processes: DataFrame | None = None) -> DataFrame:
    expected = t.expected_frame_timeline_slice.select(
        "trace_id", F.col("id").alias("expected_id"), "name", "upid",
        F.col("ts").alias("expected_ts"), F.col("dur").alias("expected_dur"))
    actual = t.actual_frame_timeline_slice.select(
        "trace_id", F.col("id").alias("actual_id"), "name", "upid", "track_id",
        F.col("ts").alias("actual_ts"), F.col("dur").alias("actual_dur"),
        "jank_type", "on_time_finish")
    if processes is not None:
        # First, so that only frames of these processes are matched.
        actual = actual.join(processes, ["trace_id", "track_id"], "inner")
    return expected.join(actual, ["trace_id", "name", "upid"], "inner")


def match_expected_frames(t: TraceSet, where: Column | None = None) -> DataFrame:
    """Expected and actual frame rows of the same token and process.

    Repeated keys multiply: two expected and two actual rows with one
    ``(name, upid)`` give four pairs.  NULL ``upid`` never matches.
    """
    df = join_expected_actual(t)
    if where is not None:
        df = df.filter(where)
    return t.dedupe(df.select("trace_id", "actual_id", "expected_id", "name", "upid",
                            "expected_ts", "expected_dur", "actual_ts", "actual_dur",
                            "jank_type", "on_time_finish"),
                  "trace_id", "actual_id", "expected_id")


def resolve_entity(dim: DataFrame, predicate: Column, key: str,
                   columns=()) -> DataFrame:
    """One entity per trace: among rows satisfying ``predicate``, the one
    with the lowest ``key`` (plus ``columns`` of that row).

    Traces with no match have no row, so a semi join with this result
    empties queries built on the lookup for those traces.  The aggregation
    is partial (``min_by`` per task, then merged), so a large trace costs no
    more than its rows to scan.
    """
    picked = F.min_by(F.struct(F.col(key), *[F.col(c) for c in columns]), F.col(key))
    return (dim.filter(predicate).groupBy("trace_id").agg(picked.alias("_e"))
            .select("trace_id", "_e.*"))
