"""System-level questions and drill-downs: CPU frequency, system_server
replies, scheduler states, binder timelines and entity lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framewise.functions.classify import (classify_blocker, classify_server_work,
                                          describe_thread_state)
from framewise.functions.text import matches_package
from framewise.functions.units import (KHZ_PER_MHZ, frac_ms_label, mhz_whole, ms_frac, ms_whole,
                                       us_frac, whole_label)
from framewise.model import TraceSet
from framewise.operators.filters import janky_condition, time_range_condition
from framewise.operators.intervals import (first_child, frame_blockers, overlap_pairs,
                                          samples_in_intervals)
from framewise.operators.joins import (join_cpu_counters, join_frames_process,
                                       join_slices_thread, resolve_entity)
from framewise.operators.ranking import number_rows, rank_all, top_k
from framewise.operators.timelines import held_values

MS = 1_000_000
SECOND = 1_000_000_000
BINDER_CALL, BINDER_REPLY = "binder transaction", "binder reply"


def _apply(df: DataFrame, *conds) -> DataFrame:
    for cond in conds:
        if cond is not None:
            df = df.filter(cond)
    return df


def _by_time():
    return [F.col("ts").asc(), F.col("id").asc()]


def _second_of(col: str = "ts"):
    return F.call_function("div", F.col(col), F.lit(SECOND))


def cpu_frequency_summary(t: TraceSet, name: str = "cpufreq") -> DataFrame:
    """Per trace and CPU: minimum, maximum and mean sampled frequency in
    whole MHz over the whole trace (the mean is per sample, not per time)."""
    samples = t.dedupe(join_cpu_counters(t, name), "trace_id", "id")
    agg = (samples.groupBy("trace_id", "cpu")
           .agg(F.min("value").alias("_min"), F.max("value").alias("_max"),
                F.avg("value").alias("_avg"))
           .select("trace_id", "cpu", mhz_whole("_min").alias("min_freq_value"),
                   mhz_whole("_max").alias("max_freq_value"),
                   mhz_whole("_avg").alias("avg_freq_value")))
    ranked = rank_all(agg, ["trace_id"], [F.col("cpu").asc()])
    return ranked.select("trace_id", "cpu",
                         whole_label("min_freq_value", " MHz").alias("min_freq"),
                         whole_label("max_freq_value", " MHz").alias("max_freq"),
                         whole_label("avg_freq_value", " MHz").alias("avg_freq"),
                         "min_freq_value", "max_freq_value", "avg_freq_value", "rank")


def cpu_frequency_over_time(t: TraceSet, name: str = "cpufreq") -> DataFrame:
    """Per trace and CPU, the mean frequency in MHz weighted by time.

    A sample's value holds until the next sample, the last one's for no time;
    ``covered_ns`` is the time between the first and the last.  A CPU that
    changes speed often while busy is sampled most then, so the plain mean of
    its samples (``cpu_frequency_summary``) misleads about throttling.
    """
    held = held_values(join_cpu_counters(t, name), ["trace_id", "cpu"])
    ns = F.coalesce(F.col("until") - F.col("ts"), F.lit(0))
    return (held.groupBy("trace_id", "cpu")
            .agg((F.max("ts") - F.min("ts")).alias("covered_ns"), F.sum(F.col("value") * ns).alias("_sum"))
            .select("trace_id", "cpu", "covered_ns",
                    F.try_divide("_sum", F.col("covered_ns") * F.lit(float(KHZ_PER_MHZ))).alias("avg_mhz")))


def server_replies(t: TraceSet, server: str = "system_server",
                   longer_than_ns: int = 3 * MS) -> DataFrame:
    """Slow binder replies of the server process, one per start time.

    The server's pid is that of the lowest-upid process with exactly the
    server's name; every process with that pid counts.  Replies starting
    together are collapsed to the longest (ties to the lowest id).
    """
    server_pid = resolve_entity(t.process, F.col("name") == server, "upid", ["pid"])
    replies = _apply(join_slices_thread(t), F.col("name") == BINDER_REPLY,
                     F.col("dur") > longer_than_ns)
    replies = replies.join(server_pid.select("trace_id", "pid"), ["trace_id", "pid"],
                           "left_semi")
    cols = ["id", "dur", "track_id", "depth", "thread"]
    per_ts = (replies.groupBy("trace_id", "ts")
              .agg(F.max_by(F.struct(*cols), F.struct(F.col("dur"), -F.col("id")))
                   .alias("_r")))
    return per_ts.select("trace_id", "ts", *[F.col(f"_r.{c}").alias(c) for c in cols])


def _with_server_work(t: TraceSet, replies: DataFrame) -> DataFrame:
    parents = replies.select("trace_id", "id", "track_id", "depth", "ts", "dur", "thread",
                             *[c for c in replies.columns if c == "rank"])
    return first_child(t, parents).withColumn("server_work",
                                              classify_server_work("child_name"))


def server_reply_work(t: TraceSet, server: str = "system_server",
                      limit: int = 20) -> DataFrame:
    """The slowest server binder replies per trace (over 3 ms), with the
    replying thread and the first work found inside each reply."""
    top = top_k(server_replies(t, server), ["trace_id"],
                [F.col("dur").desc(), F.col("id").asc()], limit, ["id"])
    out = _with_server_work(t, top)
    return out.select("trace_id", "rank", F.col("id").alias("reply_id"),
                      frac_ms_label("dur").alias("reply_dur"),
                      ms_frac("dur").alias("reply_dur_value"),
                      F.col("thread").alias("server_thread"), "server_work")


def server_work_by_category(t: TraceSet, server: str = "system_server") -> DataFrame:
    """Slow server replies per trace and kind of nested work, with no cut."""
    out = _with_server_work(t, server_replies(t, server))
    return (out.groupBy("trace_id", "server_work")
            .agg(F.count(F.lit(1)).alias("replies"), F.sum("dur").alias("_sum"),
                 F.max("dur").alias("_max"))
            .select("trace_id", "server_work", "replies",
                    ms_frac("_sum").alias("total_reply_ms"),
                    ms_frac("_max").alias("max_reply_ms")))


def thread_call_stack(t: TraceSet, tid: int, start_ns: int | None = None,
                      end_ns: int | None = None,
                      longer_than_ns: int | None = 500_000) -> DataFrame:
    """Slices of every thread with this tid starting in the range, in time
    order (a call-stack view); ``longer_than_ns=None`` keeps all."""
    rows = _apply(join_slices_thread(t, with_process=False), F.col("tid") == tid,
                  time_range_condition(start_ns, end_ns),
                  None if longer_than_ns is None else F.col("dur") > longer_than_ns)
    ranked = number_rows(rows, ["trace_id"], _by_time(), _second_of(), ["id"])
    return ranked.select("trace_id", "rank", "id", "ts", ms_frac("dur").alias("dur_ms"),
                         "name", "depth")


def thread_states(t: TraceSet, tid: int, start_ns: int | None = None,
                  end_ns: int | None = None, describe: bool = True) -> DataFrame:
    """Scheduler states of one thread (the lowest utid with this tid) that
    start in the range, in time order, described in words."""
    thread = resolve_entity(t.thread, F.col("tid") == tid, "utid")
    states = _apply(t.thread_state, time_range_condition(start_ns, end_ns))
    states = states.join(thread.select("trace_id", "utid"), ["trace_id", "utid"],
                         "left_semi")
    ranked = number_rows(states, ["trace_id"], _by_time(), _second_of(), ["id"])
    if not describe:
        return ranked.select("trace_id", "rank", "id", "ts", us_frac("dur").alias("dur_us"),
                             "state", "blocked_function")
    return ranked.select("trace_id", "rank", "id", "ts", us_frac("dur").alias("dur_us"),
                         describe_thread_state("state").alias("state_desc"),
                         "blocked_function", "io_wait")


def binder_timeline(t: TraceSet, start_ns: int | None = None,
                    end_ns: int | None = None, longer_than_ns: int = MS) -> DataFrame:
    """Binder calls and replies (over 1 ms) starting in the range, in time
    order, with thread and process.  Calls are not paired with replies."""
    rows = _apply(join_slices_thread(t), F.col("name").isin(BINDER_CALL, BINDER_REPLY),
                  F.col("dur") > longer_than_ns, time_range_condition(start_ns, end_ns))
    ranked = number_rows(rows, ["trace_id"], _by_time(), _second_of(), ["id"])
    return ranked.select("trace_id", "rank", "id", "ts", ms_frac("dur").alias("dur_ms"),
                         "name", "thread", "process", "depth")


def find_processes(t: TraceSet, package: str) -> DataFrame:
    """pid and name of every process matching an app pattern."""
    rows = t.process.filter(matches_package("name", package))
    return t.dedupe(rows, "trace_id", "upid").select("trace_id", "pid", "name")


def resolve_package(t: TraceSet, package: str) -> DataFrame:
    """Per trace, the lowest-upid process matching the package pattern."""
    return resolve_entity(t.process, matches_package("name", package), "upid",
                          ["pid", "name"])


def process_threads(t: TraceSet, package: str) -> DataFrame:
    """Threads of the first process matching an app pattern, per trace."""
    proc = resolve_package(t, package).select("trace_id", "upid")
    threads = t.thread.join(proc, ["trace_id", "upid"], "left_semi")
    return t.dedupe(threads, "trace_id", "utid").select("trace_id", "tid", "name",
                                                      "is_main_thread")


def _main_thread_states(t: TraceSet) -> DataFrame:
    threads = (t.thread.filter(F.col("is_main_thread") == 1)
               .select("trace_id", "utid", "upid", F.col("name").alias("thread")))
    procs = t.process.select("trace_id", "upid", F.col("name").alias("process"))
    dim = threads.join(procs, ["trace_id", "upid"], "inner")
    return (t.thread_state.filter(F.col("dur") >= 0)
            .join(dim, ["trace_id", "utid"], "inner"))


def main_thread_state_time(t: TraceSet) -> DataFrame:
    """How each app main thread spent its time across scheduler states;
    ``share`` of one thread's states sums to 1."""
    rows = t.dedupe(_main_thread_states(t).select("trace_id", "id", "utid", "state",
                                                "process", "thread", "dur"),
                  "trace_id", "id")
    agg = (rows.groupBy("trace_id", "utid", "state")
           .agg(F.first("process").alias("process"), F.first("thread").alias("thread"),
                F.count(F.lit(1)).alias("intervals"), F.sum("dur").alias("total_ns")))
    per_thread = F.sum("total_ns").over(Window.partitionBy("trace_id", "utid"))
    return agg.select("trace_id", "utid", "state", "process", "thread",
                      describe_thread_state("state").alias("state_desc"), "intervals",
                      "total_ns",
                      F.when(per_thread != 0, F.col("total_ns") / per_thread)
                      .alias("share"))


def blocked_function_time(t: TraceSet) -> DataFrame:
    """Uninterruptible sleep of app main threads per app and kernel blocking
    function over the fleet, split by whether it was I/O wait."""
    rows = t.dedupe(_main_thread_states(t).filter(F.col("state").isin("D", "DK"))
                  .select("trace_id", "id", "process", "blocked_function", "io_wait", "dur"),
                  "trace_id", "id")
    per_trace = (rows.groupBy("process", "blocked_function", "trace_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("dur").alias("s"),
                      F.sum(F.when(F.col("io_wait") == 1, F.col("dur")).otherwise(0))
                      .alias("io"),
                      F.sum(F.when(F.col("io_wait").isNull(), F.col("dur")).otherwise(0))
                      .alias("unk")))
    return (per_trace.groupBy("process", "blocked_function")
            .agg(F.sum("n").alias("intervals"), F.count(F.lit(1)).alias("traces"),
                 F.sum("s").alias("total_ns"), F.sum("io").alias("io_wait_ns"),
                 F.sum("unk").alias("unknown_io_ns")))


def cpu_frequency_during_jank(t: TraceSet, name: str = "cpufreq") -> DataFrame:
    """CPU frequency samples taken while a strictly janky frame of the same
    trace was being rendered, per trace and CPU, in whole MHz."""
    frames = (join_frames_process(t).filter(janky_condition() & (F.col("dur") > 0))
              .select("trace_id", F.col("ts").alias("start"),
                      (F.col("ts") + F.col("dur")).alias("end")))
    samples = join_cpu_counters(t, name)
    hits = t.dedupe(samples_in_intervals(samples, frames), "trace_id", "id")
    return (hits.groupBy("trace_id", "cpu")
            .agg(F.count(F.lit(1)).alias("samples"), F.min("value").alias("_min"),
                 F.max("value").alias("_max"), F.avg("value").alias("_avg"))
            .select("trace_id", "cpu", "samples", mhz_whole("_min").alias("min_mhz"),
                    mhz_whole("_max").alias("max_mhz"), mhz_whole("_avg").alias("avg_mhz")))


def janky_frame_blockers(t: TraceSet) -> DataFrame:
    """For every strictly janky frame, the main-thread operation (depth 0
    or 1) of the same app that overlapped it most, classified."""
    frames = join_frames_process(t).filter(janky_condition() & (F.col("dur") > 0))
    best = frame_blockers(t, frames)
    return best.select("trace_id", "frame_id", "process", ms_whole("dur").alias("dur_ms"),
                       "blocker_id", "blocker", "overlap_ns",
                       classify_blocker("blocker").alias("what_blocked"))


# Scheduler states grouped the way a frame's main-thread time is read: on a
# CPU, waiting for one, sleeping, or in uninterruptible (usually I/O) sleep.
STATE_GROUPS = {
    "running_ns": ("Running",),
    "runnable_ns": ("R", "R+"),
    "sleeping_ns": ("S",),
    "uninterruptible_ns": ("D", "DK"),
}


def janky_frame_thread_states(t: TraceSet) -> DataFrame:
    """For every strictly janky frame, how long the main thread(s) of its
    app spent running, runnable (waiting for a CPU), sleeping and in
    uninterruptible sleep while the frame was produced; ``other_ns`` holds
    the remaining states.  Open states (``dur = -1``) are left out."""
    frames = (join_frames_process(t).filter(janky_condition() & (F.col("dur") > 0))
              .select("trace_id", F.col("id").alias("frame_id"), "upid", "process",
                      F.col("ts").alias("l_ts"), F.col("dur").alias("l_dur")))
    mains = t.thread.filter(F.col("is_main_thread") == 1).select("trace_id", "utid", "upid")
    states = (t.thread_state.filter(F.col("dur") > 0)
              .join(mains, ["trace_id", "utid"], "inner")
              .select("trace_id", "upid", F.col("id").alias("state_id"), "state",
                      F.col("ts").alias("r_ts"), F.col("dur").alias("r_dur")))
    pairs = t.dedupe(overlap_pairs(frames, states, ["trace_id", "upid"])
                   .select("trace_id", "frame_id", "process", "l_dur", "state_id", "state",
                           "overlap_ns"),
                   "trace_id", "frame_id", "state_id")
    grouped = [F.col("state").isin(*codes) for codes in STATE_GROUPS.values()]
    known = F.lit(False)
    for cond in grouped:
        known = known | cond

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("overlap_ns"))), F.lit(0).cast("long"))

    agg = (pairs.groupBy("trace_id", "frame_id", "process", "l_dur")
           .agg(*[total(c).alias(n) for n, c in zip(STATE_GROUPS, grouped)],
                total(F.col("state").isNotNull() & ~known).alias("other_ns")))
    return agg.select("trace_id", "frame_id", "process", ms_whole("l_dur").alias("dur_ms"),
                      *STATE_GROUPS, "other_ns")
