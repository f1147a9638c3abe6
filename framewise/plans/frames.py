"""Frame-level jank questions: which apps drop frames, how badly, and why.

Frames are the actual frame timeline rows; the jank verdict (``jank_type``)
comes with the input and is never derived here.  Per-trace results start
with ``trace_id``; fleet results merge traces and are built as per-trace
partial results rolled up, so a trace holding a large share of the rows is
pre-aggregated where it lives before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from framewise.functions.text import matches_package
from framewise.functions.units import ms_frac, ms_whole, ms_whole_of_double, whole_label
from framewise.model import TraceSet
from framewise.operators.filters import janky_condition, package_condition
from framewise.operators.joins import (join_expected_actual, join_frames_process,
                                       process_by_track)
from framewise.operators.ranking import global_top_k, number_rows, rank_all, top_k
from framewise.sources.catalog import capture_date


def _apply(df: DataFrame, *conds) -> DataFrame:
    for cond in conds:
        if cond is not None:
            df = df.filter(cond)
    return df


def _by_dur_desc():
    return [F.col("dur").desc(), F.col("id").asc()]


def jank_by_type(t: TraceSet) -> DataFrame:
    """Per trace and jank type (compounds are their own type): count, total
    and worst duration in whole ms, mean in fractional ms.  Any jank, with
    no process join, so frames on unknown tracks count.  Ranked by total."""
    frames = (t.actual_frame_timeline_slice.select("trace_id", "id", "jank_type", "dur")
              .filter(janky_condition(include_stuffing=True)))
    agg = (t.dedupe(frames, "trace_id", "id").groupBy("trace_id", "jank_type")
           .agg(F.count(F.lit(1)).alias("count"), F.sum("dur").alias("_sum"),
                F.avg("dur").alias("_avg"), F.max("dur").alias("_max")))
    out = agg.select("trace_id", "jank_type", "count",
                     ms_whole("_sum").alias("total_ms"), ms_frac("_avg").alias("avg_ms"),
                     ms_whole("_max").alias("max_ms"))
    return rank_all(out, ["trace_id"], [F.col("total_ms").desc(), F.col("jank_type").asc()])


def _strict_frames(t: TraceSet, package: str | None = None,
                   include_stuffing: bool = False) -> DataFrame:
    return _apply(join_frames_process(t), janky_condition(include_stuffing),
                  package_condition(package, "process"))


def _frame_times(t: TraceSet, group: str, package: str | None = None,
                 include_stuffing: bool = False) -> DataFrame:
    """Each distinct janky frame's ``dur`` and ``group`` column, all that totals need to shuffle."""
    frames = _strict_frames(t, package, include_stuffing).select("trace_id", "id", group, "dur")
    return t.dedupe(frames, "trace_id", "id")


def jank_by_process(t: TraceSet, limit: int = 15) -> DataFrame:
    """Processes of each trace ranked by strict-jank time: janky frames,
    total and worst frame in whole ms.  Processes sharing a name merge."""
    frames = _frame_times(t, "process")
    agg = (frames.groupBy("trace_id", "process")
           .agg(F.count(F.lit(1)).alias("janky_frames"), F.sum("dur").alias("_sum"),
                F.max("dur").alias("_max"))
           .select("trace_id", "process", "janky_frames",
                   ms_whole("_sum").alias("total_jank_ms"),
                   ms_whole("_max").alias("worst_frame_ms")))
    ranked = rank_all(agg, ["trace_id"], [F.col("total_jank_ms").desc(),
                                          F.col("process").asc_nulls_last()])
    return ranked.filter(F.col("rank") <= limit)


def jank_overview(t: TraceSet, package: str | None = None, limit: int = 10) -> DataFrame:
    """Which apps drop frames and how badly: strict janky frames, worst,
    mean and total jank time as whole-ms labels, ranked by raw total."""
    frames = _frame_times(t, "process", package)
    agg = (frames.groupBy("trace_id", F.col("process").alias("app"))
           .agg(F.count(F.lit(1)).alias("janky_frames"), F.max("dur").alias("_max"),
                F.avg("dur").alias("_avg"), F.sum("dur").alias("_sum")))
    out = agg.select(
        "trace_id", "app", "janky_frames", "_sum",
        ms_whole("_max").alias("worst_frame_value"),
        ms_whole_of_double("_avg").alias("avg_janky_frame_value"),
        ms_whole("_sum").alias("total_jank_time_value"))
    ranked = rank_all(out, ["trace_id"], [F.col("_sum").desc(), F.col("app").asc_nulls_last()])
    return ranked.filter(F.col("rank") <= limit).select(
        "trace_id", "app", "janky_frames",
        whole_label("worst_frame_value").alias("worst_frame"),
        whole_label("avg_janky_frame_value").alias("avg_janky_frame"),
        whole_label("total_jank_time_value").alias("total_jank_time"),
        "worst_frame_value", "avg_janky_frame_value", "total_jank_time_value", "rank")


def jank_root_causes(t: TraceSet, package: str | None = None) -> DataFrame:
    """Janky frames (any jank) of known processes per jank type, with mean
    and worst duration labels, most frequent first."""
    frames = _frame_times(t, "jank_type", package, include_stuffing=True)
    agg = (frames.groupBy("trace_id", F.col("jank_type").alias("cause"))
           .agg(F.count(F.lit(1)).alias("occurrences"), F.avg("dur").alias("_avg"),
                F.max("dur").alias("_max"))
           .select("trace_id", "cause", "occurrences",
                   ms_whole_of_double("_avg").alias("avg_duration_value"),
                   ms_whole("_max").alias("worst_duration_value")))
    ranked = rank_all(agg, ["trace_id"], [F.col("occurrences").desc(), F.col("cause").asc()])
    return ranked.select("trace_id", "cause", "occurrences",
                         whole_label("avg_duration_value").alias("avg_duration"),
                         whole_label("worst_duration_value").alias("worst_duration"),
                         "avg_duration_value", "worst_duration_value", "rank")


def janky_frames(t: TraceSet, package: str | None = None, limit: int = 30) -> DataFrame:
    """The longest strictly janky frames of each trace, with type, tag and
    process."""
    top = top_k(_strict_frames(t, package), ["trace_id"], _by_dur_desc(), limit, ["id"])
    return top.select("trace_id", "rank", "id", F.col("name").alias("frame_id"),
                      ms_whole("dur").alias("dur_ms"), "jank_type", "jank_tag", "process")


# Frames are numbered in 0.1 ms duration steps, so one long trace is spread
# over many numbering tasks instead of one.
DUR_STEP_NS = 100_000


def app_janky_frames(t: TraceSet, package: str) -> DataFrame:
    """Every janky frame (any jank) of one app, longest first, numbered per
    trace with no limit."""
    frames = _apply(join_frames_process(t), janky_condition(include_stuffing=True),
                    matches_package("process", package))
    bucket = -F.call_function("div", F.col("dur"), F.lit(DUR_STEP_NS))
    ranked = number_rows(frames, ["trace_id"], _by_dur_desc(), bucket, ["id"])
    return ranked.select("trace_id", "rank", "id", F.col("name").alias("frame_id"),
                         ms_whole("dur").alias("dur_ms"), "jank_type", "jank_tag",
                         "present_type")


def _pairs_with_process(t: TraceSet, package: str | None = None) -> DataFrame:
    procs = _apply(process_by_track(t).select("trace_id", "track_id", "process"),
                   package_condition(package, "process"))
    return join_expected_actual(t, procs)


def frame_timeline(t: TraceSet, package: str, limit: int = 100) -> DataFrame:
    """An app's frames in time order, expected deadline next to actual
    duration, janky or not."""
    pairs = _pairs_with_process(t, package)
    order = [F.col("expected_ts").asc(), F.col("expected_id").asc(),
             F.col("actual_id").asc()]
    top = top_k(pairs, ["trace_id"], order, limit, ["expected_id", "actual_id"])
    return top.select("trace_id", "rank", "expected_id", "actual_id",
                      F.col("name").alias("frame_id"),
                      F.col("expected_ts").alias("expected_start"),
                      ms_frac("expected_dur").alias("expected_ms"),
                      ms_frac("actual_dur").alias("actual_ms"), "jank_type",
                      "on_time_finish")


FRAME_TOTALS_SCHEMA = StructType([
    StructField("trace_id", StringType()), StructField("process", StringType()),
    *[StructField(name, LongType()) for name in ("frames", "janky", "jank_ns", "worst_ns")]])


def trace_frame_totals(t: TraceSet) -> DataFrame:
    """Frames per trace and process name, how many are strictly janky, and the
    total and longest duration of those (NULL if none).  All fleet results about
    janky frames add up from these few rows."""
    frames = t.dedupe(join_frames_process(t).select("trace_id", "id", "process", "dur",
                                                  "jank_type"), "trace_id", "id")
    janky_ns = F.when(janky_condition(), F.col("dur"))
    return (frames.groupBy("trace_id", "process")
            .agg(F.count(F.lit(1)).alias("frames"), F.count_if(janky_condition()).alias("janky"),
                 F.sum(janky_ns).alias("jank_ns"), F.max(janky_ns).alias("worst_ns")))


def fleet_totals(totals: DataFrame, *by: str) -> DataFrame:
    """Add up the totals of traces: how many traces and frames, strictly janky
    frames and their share, total and worst jank time in whole ms."""
    fleet = totals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("traces"), F.sum("frames").alias("total_frames"),
        F.sum("janky").alias("janky_frames"), F.sum("jank_ns").alias("_sum"), F.max("worst_ns").alias("_max"))
    return fleet.select(
        *by, "traces", "total_frames", "janky_frames",
        (F.lit(100.0) * F.col("janky_frames") / F.col("total_frames")).alias("janky_pct"),
        ms_whole(F.coalesce(F.col("_sum"), F.lit(0).cast("long"))).alias("total_jank_ms"),
        ms_whole("_max").alias("worst_frame_ms"))


def fleet_jank_by_app(t: TraceSet) -> DataFrame:
    """Apps across all traces: traces, frames, strictly janky frames, their
    share, total and worst jank time in whole ms.  Built from per-trace
    partial results, so it equals the merge of any split of the traces."""
    return fleet_totals(trace_frame_totals(t), "process")


def jank_trend_by_day(t: TraceSet) -> DataFrame:
    """Fleet strict-jank rate per capture day (from the trace id's stamp);
    traces without a valid stamp form one NULL day."""
    frames = t.dedupe(join_frames_process(t).select("trace_id", "id", "jank_type"),
                    "trace_id", "id")
    per_trace = (frames.groupBy("trace_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.count_if(janky_condition()).alias("j")))
    daily = (per_trace.withColumn("capture_date", capture_date("trace_id"))
             .groupBy("capture_date")
             .agg(F.count(F.lit(1)).alias("traces"), F.sum("n").alias("frames"),
                  F.sum("j").alias("janky_frames")))
    return daily.select("capture_date", "traces", "frames", "janky_frames",
                        (F.lit(100.0) * F.col("janky_frames") / F.col("frames"))
                        .alias("janky_pct"))


def worst_frames_fleet(t: TraceSet, limit: int = 100) -> DataFrame:
    """The longest strictly janky frames across the whole fleet."""
    order = [F.col("dur").desc(), F.col("trace_id").asc(), F.col("id").asc()]
    top = global_top_k(_strict_frames(t), order, limit, ["trace_id", "id"])
    return top.select("rank", "trace_id", "id", F.col("name").alias("frame_id"), "process",
                      "jank_type", ms_whole("dur").alias("dur_ms"))


def frame_deadline_misses(t: TraceSet) -> DataFrame:
    """Per app, how often and by how much frames end after their expected
    deadline (pairs as in expected/actual matching, known processes)."""
    pairs = t.dedupe(_pairs_with_process(t).filter(F.col("actual_dur") >= 0)
                   .select("trace_id", "actual_id", "expected_id", "process",
                           "actual_ts", "actual_dur", "expected_ts", "expected_dur"),
                   "trace_id", "actual_id", "expected_id")
    lateness = ((F.col("actual_ts") + F.col("actual_dur"))
                - (F.col("expected_ts") + F.col("expected_dur")))
    late = lateness > 0
    agg = (pairs.groupBy("trace_id", "process")
           .agg(F.count(F.lit(1)).alias("pairs"), F.count_if(late).alias("late_pairs"),
                F.avg(F.when(late, lateness)).alias("_avg"),
                F.max(F.when(late, lateness)).alias("_max")))
    return agg.select("trace_id", "process", "pairs", "late_pairs",
                      (F.lit(100.0) * F.col("late_pairs") / F.col("pairs")).alias("late_pct"),
                      ms_frac("_avg").alias("avg_late_ms"),
                      ms_frac("_max").alias("max_late_ms"))


def approx_frame_percentiles(t: TraceSet, accuracy: int = 10_000) -> DataFrame:
    """Frame-duration percentiles per app over the fleet from mergeable
    quantile sketches; rank error at most ``1 / accuracy`` of the frames."""
    frames = t.dedupe(join_frames_process(t).filter(F.col("dur") >= 0)
                    .select("trace_id", "id", "process", "dur"), "trace_id", "id")
    agg = (frames.groupBy("process")
           .agg(F.count(F.lit(1)).alias("frames"),
                F.percentile_approx("dur", [0.5, 0.9, 0.99], accuracy).alias("_q")))
    return agg.select("process", "frames", F.col("_q")[0].alias("p50_ns"),
                      F.col("_q")[1].alias("p90_ns"), F.col("_q")[2].alias("p99_ns"))


def approx_traces_per_jank_type(t: TraceSet, rsd: float | None = None) -> DataFrame:
    """Per jank type over the fleet: exact frame count and the number of
    traces that show it.

    By default the trace count is exact: frames are first reduced to one row
    per (type, trace) where they live, and only those pairs, a few per trace,
    are shuffled and counted; that meets any error bound and costs less than
    a sketch when traces number in the millions.  With ``rsd`` set, a
    HyperLogLog sketch with that relative standard error is merged instead.
    """
    frames = t.dedupe(t.actual_frame_timeline_slice.select("trace_id", "id", "jank_type")
                    .filter(janky_condition(include_stuffing=True)), "trace_id", "id")
    if rsd is not None:
        return (frames.groupBy("jank_type")
                .agg(F.count(F.lit(1)).alias("frames"),
                     F.approx_count_distinct("trace_id", rsd).alias("traces_approx")))
    per_trace = frames.groupBy("jank_type", "trace_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_trace.groupBy("jank_type")
            .agg(F.sum("n").alias("frames"), F.count(F.lit(1)).alias("traces_approx")))


__all__ = [
    "jank_by_type", "jank_by_process", "jank_overview", "jank_root_causes",
    "janky_frames", "app_janky_frames", "frame_timeline", "fleet_jank_by_app",
    "jank_trend_by_day", "worst_frames_fleet", "frame_deadline_misses",
    "approx_frame_percentiles", "approx_traces_per_jank_type",
]
