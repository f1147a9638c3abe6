"""Thread-level work: long main-thread operations, slow binder calls,
render-thread waits, garbage collection and compositor work.

Every query joins slices to their thread (and process) through the thread
track, filters on duration, depth, thread role and name, and then either
keeps the longest rows per trace or totals them.  Thresholds are strict
(``>``) and in nanoseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.functions.classify import (blocker_category, classify_binder_severity,
                                          classify_blocker, classify_render_wait)
from framewise.functions.text import any_contains_ci, single_line, starts_ci
from framewise.functions.units import (frac_ms_label, ms_frac, ms_whole, whole_label)
from framewise.model import TraceSet
from framewise.operators.filters import package_condition
from framewise.operators.joins import join_slices_thread
from framewise.operators.ranking import rank_all, top_k

MS = 1_000_000

VSYNC_MARKERS = ("VSYNC-app", "VSYNC-sf")
# Main-thread slices that are not blockers in themselves (exact names).
NOT_BLOCKERS = ("VSYNC-app", "VSYNC-sf", "activityStart", "activityResume",
                "Looper.dispatch: Handler (android.app.ActivityThread$H) {")
# Render-thread waits listed by the technical report.
RENDER_WAIT_NAMES = ("dequeue", "waitFor", "queueBuffer", "postAndWait", "Vulkan", "flush")
# Render-thread waits explained by the diagnosis (GPU instead of postAndWait).
RENDER_BOTTLENECK_NAMES = ("dequeue", "waitFor", "queueBuffer", "GPU", "flush", "Vulkan")
# Garbage-collection slice names: the totals also count young collections.
GC_TOTAL_NAMES = ("GC", "concurrent copying", "young")
GC_PAUSE_NAMES = ("GC", "concurrent copying")
COMPOSITOR = "/system/bin/surfaceflinger"
BINDER_CALL = "binder transaction"


def _apply(df: DataFrame, *conds) -> DataFrame:
    for cond in conds:
        if cond is not None:
            df = df.filter(cond)
    return df


def _longest(df: DataFrame, limit: int | None) -> DataFrame:
    return top_k(df, ["trace_id"], [F.col("dur").desc(), F.col("id").asc()], limit, ["id"])


def _main():
    return F.col("is_main_thread") == 1


def _render():
    return starts_ci("thread", "RenderThread")


def main_thread_op_rows(t: TraceSet, package: str | None = None) -> DataFrame:
    return _apply(join_slices_thread(t), _main(), F.col("dur") > 5 * MS,
                  F.col("depth") == 0, F.col("name").isNotNull(),
                  ~F.col("name").isin(list(VSYNC_MARKERS)),
                  package_condition(package, "process"))


def long_main_thread_ops(t: TraceSet, package: str | None = None,
                         limit: int = 25) -> DataFrame:
    """Longest top-level main-thread operations (over 5 ms), one line each."""
    top = _longest(main_thread_op_rows(t, package), limit)
    return top.select("trace_id", "rank", "id", "process", ms_whole("dur").alias("dur_ms"),
                      single_line("name").alias("operation"))


def binder_call_rows(t: TraceSet, package: str | None = None) -> DataFrame:
    return _apply(join_slices_thread(t), _main(), F.col("name") == BINDER_CALL,
                  F.col("dur") > 3 * MS, package_condition(package, "process"))


def slow_binder_transactions(t: TraceSet, package: str | None = None,
                             limit: int = 20) -> DataFrame:
    """Slowest binder calls (over 3 ms, any depth) made from main threads."""
    top = _longest(binder_call_rows(t, package), limit)
    return top.select("trace_id", "rank", "id", F.col("process").alias("caller_process"),
                      ms_whole("dur").alias("dur_ms"), "name")


def binder_call_severity(t: TraceSet, package: str | None = None,
                         limit: int = 20) -> DataFrame:
    """The slowest main-thread binder calls graded by severity."""
    top = _longest(binder_call_rows(t, package), limit)
    return top.select("trace_id", "rank", "id", F.col("process").alias("caller_app"),
                      frac_ms_label("dur").alias("blocked_for"),
                      ms_frac("dur").alias("blocked_for_value"),
                      classify_binder_severity("dur").alias("severity"))


def render_wait_rows(t: TraceSet, names, package: str | None = None) -> DataFrame:
    return _apply(join_slices_thread(t), _render(), F.col("dur") > 2 * MS,
                  any_contains_ci("name", names), package_condition(package, "process"))


def render_buffer_waits(t: TraceSet, package: str | None = None,
                        limit: int = 20) -> DataFrame:
    """Longest buffer, fence and GPU waits (over 2 ms) on render threads."""
    top = _longest(render_wait_rows(t, RENDER_WAIT_NAMES, package), limit)
    return top.select("trace_id", "rank", "id", "process", ms_frac("dur").alias("dur_ms"),
                      F.col("name").alias("operation"))


def render_bottlenecks(t: TraceSet, package: str | None = None,
                       limit: int = 15) -> DataFrame:
    """Longest render-thread waits with an explanation of each."""
    top = _longest(render_wait_rows(t, RENDER_BOTTLENECK_NAMES, package), limit)
    return top.select("trace_id", "rank", "id", F.col("process").alias("app"),
                      frac_ms_label("dur").alias("duration"),
                      ms_frac("dur").alias("duration_value"),
                      F.col("name").alias("operation"),
                      classify_render_wait("name").alias("explanation"))


def blocker_rows(t: TraceSet, package: str | None = None) -> DataFrame:
    return _apply(join_slices_thread(t), _main(), F.col("dur") > 5 * MS,
                  F.col("depth") <= 1, F.col("name").isNotNull(),
                  ~F.col("name").isin(list(NOT_BLOCKERS)),
                  package_condition(package, "process"))


def main_thread_blockers(t: TraceSet, package: str | None = None,
                         limit: int = 30) -> DataFrame:
    """What stalled main threads for over 5 ms (depth 0 or 1), classified.
    A parent and its child can both appear."""
    top = _longest(blocker_rows(t, package), limit)
    return top.select("trace_id", "rank", "id", F.col("process").alias("app"),
                      whole_label(ms_whole("dur")).alias("duration"),
                      ms_whole("dur").alias("duration_value"),
                      classify_blocker("name").alias("what_blocked"))


def gc_pauses(t: TraceSet, package: str | None = None, limit: int = 15) -> DataFrame:
    """Longest garbage-collection slices (over 0.5 ms) on any thread."""
    rows = _apply(join_slices_thread(t), F.col("dur") > 500_000,
                  any_contains_ci("name", GC_PAUSE_NAMES),
                  package_condition(package, "process"))
    top = _longest(rows, limit)
    return top.select("trace_id", "rank", "id", F.col("process").alias("app"), "thread",
                      frac_ms_label("dur").alias("gc_pause"),
                      ms_frac("dur").alias("gc_pause_value"),
                      F.col("name").alias("gc_type"))


def compositor_work(t: TraceSet, limit: int = 20) -> DataFrame:
    """Longest top-level slices (over 2 ms) of the compositor process."""
    rows = _apply(join_slices_thread(t), F.col("process") == COMPOSITOR,
                  F.col("dur") > 2 * MS, F.col("depth") == 0)
    top = _longest(rows, limit)
    return top.select("trace_id", "rank", "id", "ts", ms_frac("dur").alias("dur_ms"), "name")


def gc_by_process(t: TraceSet, limit: int = 10) -> DataFrame:
    """Processes ranked by total garbage-collection slice time (over
    0.1 ms; young collections included; nested slices each count)."""
    rows = _apply(join_slices_thread(t), F.col("dur") > 100_000,
                  any_contains_ci("name", GC_TOTAL_NAMES))
    agg = (t.dedupe(rows.select("trace_id", "id", "process", "dur"), "trace_id", "id")
           .groupBy("trace_id", "process")
           .agg(F.count(F.lit(1)).alias("gc_count"), F.sum("dur").alias("_sum"),
                F.max("dur").alias("_max"))
           .select("trace_id", "process", "gc_count", ms_whole("_sum").alias("total_gc_ms"),
                   ms_whole("_max").alias("worst_gc_ms")))
    ranked = rank_all(agg, ["trace_id"], [F.col("total_gc_ms").desc(),
                                          F.col("process").asc_nulls_last()])
    return ranked.filter(F.col("rank") <= limit)


def blocker_categories(t: TraceSet) -> DataFrame:
    """Main-thread blocker time per app and blocker category, fleet-wide."""
    rows = t.dedupe(blocker_rows(t).select("trace_id", "id", "process", "name", "dur"),
                  "trace_id", "id")
    per_trace = (rows.groupBy(F.col("process").alias("app"),
                              blocker_category("name").alias("category"), "trace_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("dur").alias("s")))
    fleet = (per_trace.groupBy("app", "category")
             .agg(F.sum("n").alias("slices"), F.count(F.lit(1)).alias("traces"),
                  F.sum("s").alias("_sum")))
    return fleet.select("app", "category", "slices", "traces",
                        ms_whole("_sum").alias("total_ms"))


def render_waits_by_category(t: TraceSet) -> DataFrame:
    """Render-thread waits per trace, app and explanation, with no cut."""
    rows = t.dedupe(render_wait_rows(t, RENDER_BOTTLENECK_NAMES)
                  .select("trace_id", "id", "process", "name", "dur"), "trace_id", "id")
    agg = (rows.groupBy("trace_id", F.col("process").alias("app"),
                        classify_render_wait("name").alias("explanation"))
           .agg(F.count(F.lit(1)).alias("waits"), F.sum("dur").alias("_sum"),
                F.max("dur").alias("_max")))
    return agg.select("trace_id", "app", "explanation", "waits",
                      ms_frac("_sum").alias("total_ms"), ms_frac("_max").alias("max_ms"))


def binder_severity_by_app(t: TraceSet) -> DataFrame:
    """Slow main-thread binder calls per app and severity, fleet-wide."""
    rows = t.dedupe(binder_call_rows(t).select("trace_id", "id", "process", "dur"),
                  "trace_id", "id")
    per_trace = (rows.groupBy(F.col("process").alias("caller_app"),
                              classify_binder_severity("dur").alias("severity"), "trace_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("dur").alias("s"),
                      F.max("dur").alias("m")))
    fleet = (per_trace.groupBy("caller_app", "severity")
             .agg(F.sum("n").alias("calls"), F.count(F.lit(1)).alias("traces"),
                  F.sum("s").alias("_sum"), F.max("m").alias("_max")))
    return fleet.select("caller_app", "severity", "calls", "traces",
                        ms_frac("_sum").alias("total_ms"), ms_frac("_max").alias("worst_ms"))
