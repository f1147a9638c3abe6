"""Patterns of jank: when it comes, what comes with it and where time goes.

Single frames say little about how an app behaves.  These queries look over
many frames, and most of them over all traces of a fleet: stretches in which
an app kept janking, operations that take more of janky frames than of smooth
ones, the day on which an app's jank rate changed, the call paths that main
threads spend their time in, and the processes that kept them off the CPU.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framewise.functions.text import operation_name
from framewise.model import TraceSet
from framewise.operators.filters import NO_JANK, janky_condition
from framewise.operators.intervals import (DEFAULT_BUCKET_NS, bucket_of, carry_down, explode_span, overlap_pairs,
                                           slice_parents)
from framewise.operators.joins import frames_with_process, join_frames_process, join_slices_thread
from framewise.operators.ranking import number_rows
from framewise.operators.timelines import (STRETCH_NS, best_beyond, clip_to_buckets, time_by_kind,
                                           uncovered_from)
from framewise.plans.causes import janky_spans
from framewise.sources.catalog import capture_date

NS_PER_MS = 1_000_000
RUNNABLE_STATES = ("R", "R+")
IDLE_PID = 0


def jank_episodes(t: TraceSet, gap_ms: int = 100) -> DataFrame:
    """Stretches of each trace in which an app kept janking, worst first.

    A strictly janky frame belongs to the current episode of its process if it
    starts at most ``gap_ms`` after all earlier ones ended.  ``jank_ns`` is the
    time covered by at least one frame of the episode.
    """
    group, order, stretch = ["trace_id", "upid"], ["start", "frame_id"], bucket_of("start", STRETCH_NS)
    frames = janky_spans(t).select(*group, "frame_id", "process", "dur", "start", "end")
    seen = best_beyond(frames, group, order, stretch, "end", "seen")
    joins = F.coalesce(F.col("start") - F.col("seen") <= gap_ms * NS_PER_MS, F.lit(False))
    # An episode is known by the start of the frame that opened it: the latest such start so far.
    marked = best_beyond(seen.withColumn("opens", F.when(~joins, F.col("start"))), group, order, stretch,
                         "opens", "opened")
    fresh = F.greatest(F.col("end") - F.greatest("start", "seen"), F.lit(0))
    longest = F.struct("dur", -F.col("start"), -F.col("frame_id"))
    episodes = (marked.withColumn("start_ns", F.coalesce("opens", "opened"))
                .groupBy(*group, "start_ns", "process")
                .agg(F.max("end").alias("end_ns"), F.count(F.lit(1)).alias("janky_frames"),
                     F.sum(fresh).alias("jank_ns"), F.max_by("frame_id", longest).alias("worst_frame_id")))
    ranked = number_rows(episodes, ["trace_id"], [F.col("jank_ns").desc(), F.col("start_ns"), F.col("upid")],
                         -bucket_of("jank_ns", NS_PER_MS), ["trace_id", "upid", "start_ns"])
    return ranked.select("trace_id", "upid", "start_ns", "end_ns", "process", "janky_frames", "jank_ns",
                         "worst_frame_id", "rank")


def jank_suspects(t: TraceSet) -> DataFrame:
    """Main-thread operations by how much more of an app's janky frames they
    take than of its smooth ones, over all traces.

    Nested slices of one operation count once.  A share is NULL if the app has
    no frame of that sort.
    """
    smooth = F.col("jank_type") == NO_JANK
    frames = (frames_with_process(t, (janky_condition() | smooth) & (F.col("dur") > 0))
              .select("trace_id", "upid", "id", "process", (~smooth).alias("janky"), "dur",
                      F.col("ts").alias("start"), (F.col("ts") + F.col("dur")).alias("end")))
    work = (join_slices_thread(t)
            .filter((F.col("is_main_thread") == 1) & (F.col("dur") > 0) & F.col("name").isNotNull())
            .select("trace_id", "upid", operation_name("name").alias("kind"), F.col("ts").alias("start"),
                    (F.col("ts") + F.col("dur")).alias("end")))
    janky = F.col("janky")
    by_operation = (time_by_kind(frames, work, ["trace_id", "upid"])
                    .groupBy("process", F.col("kind").alias("operation"))
                    .agg(F.count_if(janky).alias("janky_frames"), F.count_if(~janky).alias("smooth_frames"),
                         F.sum(F.when(janky, F.col("ns")).otherwise(0)).alias("janky_ns"),
                         F.sum(F.when(janky, 0).otherwise(F.col("ns"))).alias("smooth_ns")))
    totals = frames.groupBy(F.col("process").alias("app")).agg(
        F.sum(F.when(janky, F.col("dur"))).alias("all_janky"), F.sum(F.when(~janky, F.col("dur"))).alias("all_smooth"))
    return (by_operation.join(totals, F.col("process").eqNullSafe(F.col("app")))
            .withColumn("janky_share", F.col("janky_ns") / F.col("all_janky"))
            .withColumn("smooth_share", F.col("smooth_ns") / F.col("all_smooth"))
            .select("process", "operation", "janky_frames", "smooth_frames", "janky_share", "smooth_share",
                    (F.col("janky_share") - F.col("smooth_share")).alias("excess")))


def frames_per_trace(t: TraceSet) -> DataFrame:
    """Frames and strictly janky frames per trace and process name, with the trace's capture day."""
    frames = t.dedupe(join_frames_process(t).select("trace_id", "id", "jank_type", "process"), "trace_id", "id")
    return (frames.groupBy("trace_id", "process")
            .agg(F.count(F.lit(1)).alias("frames"), F.count_if(janky_condition()).alias("janky"))
            .withColumn("capture_date", capture_date("trace_id")))


def _log_likelihood(janky, frames):
    """Of the frames, each janky with the share that was: j ln(j/n) + (n - j) ln((n - j)/n)."""
    def term(part):
        return F.when(part > 0, part * F.ln(part / frames)).otherwise(F.lit(0.0))
    return term(janky) + term(frames - janky)


def jank_rate_shifts(per_trace: DataFrame) -> DataFrame:
    """The capture day on which each app's jank rate changed most.

    ``per_trace`` is that of ``frames_per_trace``; traces without a capture day are left out.
    Each day but an app's first may split its frames in two.  The score says how much better
    two rates, before the day and from it on, explain the frames than one rate does.
    Apps seen on one day only have no row.
    """
    daily = (per_trace.where("capture_date IS NOT NULL").groupBy("process", "capture_date")
             .agg(F.sum("frames").alias("n"), F.sum("janky").alias("j")))
    # One row per app and day, so an app's window is as long as the calendar.
    app = Window.partitionBy("process")
    earlier = app.orderBy("capture_date").rowsBetween(Window.unboundedPreceding, -1)
    sides = (daily.select("process", "capture_date", F.sum("n").over(earlier).alias("frames_before"),
                          F.sum("j").over(earlier).alias("janky_before"), F.sum("n").over(app).alias("n"),
                          F.sum("j").over(app).alias("j"))
             .where("frames_before IS NOT NULL")
             .withColumn("frames_after", F.col("n") - F.col("frames_before"))
             .withColumn("janky_after", F.col("j") - F.col("janky_before")))
    gain = (_log_likelihood(F.col("janky_before"), F.col("frames_before"))
            + _log_likelihood(F.col("janky_after"), F.col("frames_after")) - _log_likelihood(F.col("j"), F.col("n")))
    scored = sides.withColumn("score", F.round(gain, 6))
    columns = ["capture_date", "score", "frames_before", "janky_before", "frames_after", "janky_after"]
    best = F.max_by(F.struct(*columns), F.struct("score", -F.unix_date("capture_date")))
    return (scored.groupBy("process").agg(best.alias("s")).select("process", "s.*")
            .select("process", F.col("capture_date").alias("shift_date"), "score", "frames_before", "janky_before",
                    (100.0 * F.col("janky_before") / F.col("frames_before")).alias("pct_before"), "frames_after",
                    "janky_after", (100.0 * F.col("janky_after") / F.col("frames_after")).alias("pct_after")))


def save_jank_rate_shifts(t: TraceSet, out: str) -> DataFrame:
    """Save ``jank_rate_shifts`` under ``out``, and return it as saved.

    Traces whose id holds no valid capture time can't be placed on a day.
    They are listed with their frames in ``undated_traces`` beside the result.
    """
    root = out.rstrip("/")
    frames_per_trace(t).write.mode("overwrite").parquet(f"{root}/frames_per_trace")
    per_trace = t.spark.read.parquet(f"{root}/frames_per_trace")
    (per_trace.where("capture_date IS NULL").groupBy("trace_id").agg(F.sum("frames").alias("frames"))
     .write.mode("overwrite").parquet(f"{root}/undated_traces"))
    jank_rate_shifts(per_trace).write.mode("overwrite").parquet(f"{root}/jank_rate_shifts")
    return t.spark.read.parquet(f"{root}/jank_rate_shifts")


def main_thread_flame_graph(t: TraceSet) -> DataFrame:
    """Where app main threads spend their time: call paths with their calls,
    total time and own time, over all traces.

    A path joins the names from the topmost known slice down by ``;``.  Own
    time is what no child covers.  Slices still open when the capture ended
    only appear in the paths of others.
    """
    name = operation_name(F.coalesce("name", F.lit("(no name)")))
    main = join_slices_thread(t).filter(F.col("is_main_thread") == 1).withColumn("name", name)
    slices = slice_parents(TraceSet({"slice": main}), keep=["name", "ts", "dur", "process"])
    until = F.when(F.col("dur") > 0, F.col("ts") + F.col("dur"))
    none = F.lit(None)
    placed = carry_down(slices, {
        "path": (F.col("name"), F.concat_ws(";", "up_path", "name")), "until": (until, until),
        "above": (none.cast("string"), F.col("up_path")), "above_until": (none.cast("long"), F.col("up_until")),
    }, "flame-graph").where("dur >= 0")
    # What children cover is taken off their parent's path, so no slice is looked up again.
    inside = (placed.where("until IS NOT NULL AND above_until IS NOT NULL")
              .select("trace_id", "parent_id", "process", "above", F.col("ts").alias("start"),
                      F.least("until", "above_until").alias("end")))
    free = F.col("end") - uncovered_from(["trace_id", "parent_id", "_b"])
    covered = (clip_to_buckets(inside).withColumn("ns", free).where("ns > 0")
               .select("process", F.col("above").alias("path"), F.lit(0).alias("calls"), F.lit(0).alias("total"),
                       (-F.col("ns")).alias("own")))
    return (placed.select("process", "path", F.lit(1).alias("calls"), F.col("dur").alias("total"),
                          F.col("dur").alias("own")).unionByName(covered)
            .groupBy("process", "path")
            .agg(F.sum("calls").alias("calls"), F.sum("total").alias("total_ns"), F.sum("own").alias("self_ns")))


def _waits_with_cpu(t: TraceSet) -> DataFrame:
    """Times at which a main thread could run but had no CPU, with the CPU it got next."""
    main = (t.distinct_table("thread", "upid", "is_main_thread").where("is_main_thread = 1")
            .select("trace_id", "utid", "upid"))
    at = ["trace_id", "utid", "upid", "at", "got_cpu", "id", "ts", "dur", "run"]
    waits = (t.thread_state.filter(F.col("state").isin(*RUNNABLE_STATES) & (F.col("dur") > 0))
             .join(main, ["trace_id", "utid"])
             .withColumn("at", F.col("ts") + F.col("dur")).withColumn("got_cpu", F.lit(False))
             .withColumn("run", F.lit(None).cast("struct<ts:bigint,id:bigint,cpu:int>")).select(*at))
    runs = (t.sched.join(main, ["trace_id", "utid"])
            .withColumn("at", F.col("ts")).withColumn("got_cpu", F.lit(True))
            .withColumn("run", F.struct("ts", "id", "cpu")).select(*at))
    # False sorts before true: a run that starts when a wait ends comes after it.
    placed = best_beyond(waits.unionByName(runs), ["trace_id", "utid"], ["at", "got_cpu", "id"],
                         bucket_of("at", STRETCH_NS), "run", "next", ahead=True)
    return placed.where("NOT got_cpu AND next IS NOT NULL").select(
        "trace_id", "upid", "utid", F.col("id").alias("wait_id"), F.col("next.cpu").alias("cpu"),
        F.col("ts").alias("r_ts"), F.col("dur").alias("r_dur"))


def cpu_contention(t: TraceSet) -> DataFrame:
    """Which processes held the CPU while an app's main thread waited for it
    during strictly janky frames, over all traces.

    Needs the table ``sched``.  A wait is for the CPU on which the thread runs
    next; a wait that never ends is for none.  Threads of one process name
    count once where they overlap.  The idle process is no rival.
    """
    frames = janky_spans(t).select("trace_id", "upid", "frame_id", F.col("process").alias("app"),
                                   F.col("start").alias("l_ts"), F.col("dur").alias("l_dur"))
    delays = (overlap_pairs(frames, _waits_with_cpu(t), ["trace_id", "upid"]).where("overlap_ns IS NOT NULL")
              .withColumn("start", F.greatest("l_ts", "r_ts"))
              .select("trace_id", "cpu", "frame_id", "wait_id", "utid", "app", "start",
                      (F.col("start") + F.col("overlap_ns")).alias("end")))
    owners = (t.distinct_table("thread", "upid")
              .join(t.distinct_table("process", "pid", "name"), ["trace_id", "upid"], "left")
              .select("trace_id", "utid", "pid", F.col("name").alias("rival")))
    runs = (t.sched.filter(F.col("dur") > 0).join(owners, ["trace_id", "utid"], "left")
            .where(~F.col("pid").eqNullSafe(IDLE_PID))
            .select("trace_id", "cpu", F.col("utid").alias("r_utid"), "rival", F.col("ts").alias("r_start"),
                    (F.col("ts") + F.col("dur")).alias("r_end")))
    shared = (clip_to_buckets(delays)
              .join(explode_span(runs, "r_start", F.col("r_end") - 1, DEFAULT_BUCKET_NS), ["trace_id", "cpu", "_b"])
              .where("r_start < end AND r_end > start AND r_utid <> utid")
              .withColumn("start", F.greatest("start", "r_start")).withColumn("end", F.least("end", "r_end")))
    free = F.col("end") - uncovered_from(["trace_id", "frame_id", "wait_id", "_b", "rival"])
    # Frame ids are local to a trace: count within each, then add up.
    per_trace = (shared.withColumn("ns", free).where("ns > 0").groupBy("app", "rival", "trace_id")
                 .agg(F.count_distinct("frame_id").alias("f"), F.sum("ns").alias("w")))
    return per_trace.groupBy("app", "rival").agg(F.sum("f").alias("janky_frames"), F.sum("w").alias("wait_ns"))
