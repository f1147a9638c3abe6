"""Why frames janked: what the app did, where it ran and whom it waited for.

The other frame queries say which frames were janky.  These put each janky
frame next to the work of its own app during the frame: how much of it went
to binder calls, layout, garbage collection and render waits, on which CPUs
and how fast it ran, and which services kept its main thread waiting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.functions.classify import classify_server_work
from framewise.functions.text import any_contains_ci, starts_ci
from framewise.functions.units import KHZ_PER_MHZ
from framewise.model import TraceSet
from framewise.operators.filters import janky_condition
from framewise.operators.intervals import first_child, overlap_pairs
from framewise.operators.joins import frames_with_process, join_cpu_counters, join_slices_thread
from framewise.operators.timelines import covered_time, integrate_samples
from framewise.plans.slices import BINDER_CALL, GC_PAUSE_NAMES, RENDER_BOTTLENECK_NAMES

BINDER_REPLY = "binder reply"
LAYOUT_PREFIXES = ("inflate", "inflation", "measure", "layout")


def _end():
    return F.col("ts") + F.col("dur")


def janky_spans(t: TraceSet) -> DataFrame:
    """Each strictly janky frame of a known process that lasted, once."""
    return frames_with_process(t, janky_condition() & (F.col("dur") > 0)).select(
        "trace_id", "upid", F.col("id").alias("frame_id"), "process", "jank_type", "dur",
        F.col("ts").alias("start"), _end().alias("end"))


def janky_frame_diagnosis(t: TraceSet) -> DataFrame:
    """For every strictly janky frame, how much of it its app spent in binder
    calls and layout on the main thread, in garbage collection on any thread
    and in render-thread waits.

    Nested or parallel slices of one kind count once, so no part exceeds the
    frame's duration; kinds may overlap each other.
    """
    main = F.col("is_main_thread") == 1
    layout = F.lit(False)
    for prefix in LAYOUT_PREFIXES:
        layout = layout | starts_ci("name", prefix)
    binder, gc = F.col("name") == BINDER_CALL, any_contains_ci("name", GC_PAUSE_NAMES)
    waits = any_contains_ci("name", RENDER_BOTTLENECK_NAMES)
    kinds = {"binder_ns": main & binder, "layout_ns": main & layout, "gc_ns": gc,
             "render_wait_ns": starts_ci("thread", "RenderThread") & waits}
    work = (join_slices_thread(t).filter((F.col("dur") > 0) & (binder | layout | gc | waits))
            .withColumn("kind", F.explode(F.array_compact(F.array(
                *[F.when(cond, F.lit(kind)) for kind, cond in kinds.items()]))))
            .select("trace_id", "upid", "kind", F.col("ts").alias("start"), _end().alias("end")))
    return (covered_time(janky_spans(t), work, ["trace_id", "upid"], list(kinds))
            .select("trace_id", "frame_id", "process", "jank_type", "dur", *kinds))


def janky_frame_cpus(t: TraceSet) -> DataFrame:
    """On which CPUs the main and render threads ran during each strictly
    janky frame, for how long, and at what mean frequency in MHz.

    Needs the table ``sched``.  The mean is weighted by time.  Time before a
    CPU's first frequency sample counts as run time only; where nothing else
    remains, the frequency is NULL.
    """
    frames = janky_spans(t)
    threads = (t.distinct_table("thread", "upid", "name", "is_main_thread")
               .filter((F.col("is_main_thread") == 1) | starts_ci("name", "RenderThread"))
               .select("trace_id", "utid", "upid"))
    runs = (t.sched.filter(F.col("dur") > 0).distinct().join(threads, ["trace_id", "utid"])
            .select("trace_id", "upid", "cpu", F.col("ts").alias("r_ts"), F.col("dur").alias("r_dur")))
    on_cpu = (overlap_pairs(frames.select("trace_id", "upid", "frame_id", "process",
                                          F.col("start").alias("l_ts"), F.col("dur").alias("l_dur")),
                            runs, ["trace_id", "upid"])
              .where("overlap_ns IS NOT NULL")
              .withColumn("start", F.greatest("l_ts", "r_ts"))
              .select("trace_id", "frame_id", "cpu", "process", "start",
                      (F.col("start") + F.col("overlap_ns")).alias("end")))
    ends = frames.groupBy("trace_id").agg(F.max("end").alias("last_end"))
    pieces = integrate_samples(on_cpu, join_cpu_counters(t), ends, ["trace_id", "cpu"])
    known = F.sum("known_ns")
    return (pieces.groupBy("trace_id", "frame_id", "cpu", "process")
            .agg(F.sum(F.col("end") - F.col("start")).alias("run_ns"),
                 F.try_divide(F.sum("integral"), known * F.lit(float(KHZ_PER_MHZ))).alias("avg_mhz")))


def _binder_links(t: TraceSet) -> tuple[DataFrame, DataFrame]:
    """Every binder call, and the replies linked to calls by ``call_id``."""
    slices = join_slices_thread(t)
    calls = t.dedupe(slices.filter(F.col("name") == BINDER_CALL), "trace_id", "id").select(
        "trace_id", F.col("id").alias("call_id"), F.col("ts").alias("call_ts"),
        F.col("dur").alias("call_dur"), F.col("process").alias("caller_process"),
        F.col("thread").alias("caller_thread"), F.col("upid").alias("caller_upid"),
        F.col("is_main_thread").alias("caller_is_main"))
    links = t.flow.select("trace_id", F.col("slice_out").alias("call_id"), F.col("slice_in").alias("id"))
    # Repeated links and repeated replies both end here.
    replies = (slices.filter(F.col("name") == BINDER_REPLY).join(links, ["trace_id", "id"])
               .select("trace_id", "call_id", F.col("id").alias("reply_id"), F.col("ts").alias("reply_ts"),
                       F.col("dur").alias("reply_dur"), F.col("process").alias("server_process"),
                       F.col("thread").alias("server_thread"), "track_id", "depth").distinct())
    return calls, replies


def binder_pairs(t: TraceSet) -> DataFrame:
    """Every binder call with each reply it waited for, and who answered.

    Needs the table ``flow``, whose links lead from a call to its reply, in
    another process as a rule.  A call without a known reply has one row with
    NULLs; links to other slices don't count, and times aren't compared.
    """
    calls, replies = _binder_links(t)
    return calls.join(replies, ["trace_id", "call_id"], "left").select(
        "trace_id", "call_id", "call_ts", "call_dur", "caller_process", "caller_thread",
        "reply_id", "reply_ts", "reply_dur", "server_process", "server_thread")


def jank_by_server(t: TraceSet) -> DataFrame:
    """Which services, doing what, kept main threads waiting during strictly
    janky frames: frames and calls concerned, and time waited, over all traces.

    A call counts for every janky frame of its process that it overlaps, with
    the time they share.  Needs the table ``flow``.
    """
    calls, replies = _binder_links(t)
    waits = (calls.where("caller_is_main = 1 AND call_dur > 0")
             .select("trace_id", F.col("caller_upid").alias("upid"), "call_id",
                     F.col("caller_process").alias("app"), F.col("call_ts").alias("l_ts"),
                     F.col("call_dur").alias("l_dur")))
    frames = janky_spans(t).select("trace_id", "upid", "frame_id", F.col("start").alias("r_ts"),
                                   F.col("dur").alias("r_dur"))
    delays = (overlap_pairs(waits, frames, ["trace_id", "upid"]).where("overlap_ns IS NOT NULL")
              .select("trace_id", "call_id", "frame_id", "app", "overlap_ns"))
    parents = replies.select("trace_id", F.col("reply_id").alias("id"), "track_id", "depth",
                             F.col("reply_ts").alias("ts"), F.col("reply_dur").alias("dur")).distinct()
    work = first_child(t, parents).select("trace_id", F.col("id").alias("reply_id"),
                                          classify_server_work("child_name").alias("server_work"))
    # A call with several replies of one service and kind of work still waited once.
    who = ["app", "server_process", "server_work"]
    once = (delays.join(replies.select("trace_id", "call_id", "reply_id", "server_process"), ["trace_id", "call_id"])
            .join(work, ["trace_id", "reply_id"]).drop("reply_id").distinct())
    # Ids are local to a trace: count within each, then add up.
    per_trace = once.groupBy(*who, "trace_id").agg(
        F.count_distinct("frame_id").alias("f"), F.count_distinct("call_id").alias("c"), F.sum("overlap_ns").alias("w"))
    return per_trace.groupBy(*who).agg(F.sum("f").alias("janky_frames"), F.sum("c").alias("calls"),
                                       F.sum("w").alias("wait_ns"))
