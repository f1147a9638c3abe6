"""Ready-to-run jobs: each takes a Spark session and the folder holding the
exported tables (``<root>/<table>.parquet``) and returns the result DataFrame.

These are the entry points a scheduler or notebook calls.  Drill-down jobs
take their arguments as keywords; the defaults are example arguments that
exercise the drill-downs on a typical fleet export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.functions import classify as C
from framewise.functions import units as U
from framewise.functions.text import single_line as single_line_col
from framewise.model import TraceSet
from framewise.operators import filters as FL
from framewise.operators import intervals as IV
from framewise.operators import joins as J
from framewise.plans import causes as CA
from framewise.plans import frames as FR
from framewise.plans import patterns as PT
from framewise.plans import slices as SL
from framewise.plans import system as SY
from framewise.sources.catalog import trace_catalog as catalog_of
from framewise.sources.sql import preview_table as preview_of
from framewise.sources.sql import trace_sql as sql_over
from framewise.sources.traces import load_traces as open_traces
from framewise.sources.traces import table_health

EXAMPLE_PACKAGE = "settings"
EXAMPLE_TID = 1601
EXAMPLE_START_NS = 0
EXAMPLE_END_NS = 1_000_000_000_000_000


def traces(spark: SparkSession, root: str, *extra: str) -> TraceSet:
    return open_traces(spark, root, validate=False, extra=extra)


# Frames ---------------------------------------------------------------------

def jank_by_type(spark, root):
    return FR.jank_by_type(traces(spark, root))


def jank_by_process(spark, root, limit=15):
    return FR.jank_by_process(traces(spark, root), limit)


def jank_overview(spark, root, package=None, limit=10):
    return FR.jank_overview(traces(spark, root), package, limit)


def jank_root_causes(spark, root, package=None):
    return FR.jank_root_causes(traces(spark, root), package)


def janky_frames(spark, root, package=None, limit=30):
    return FR.janky_frames(traces(spark, root), package, limit)


def app_janky_frames(spark, root, package=EXAMPLE_PACKAGE):
    return FR.app_janky_frames(traces(spark, root), package)


def frame_timeline(spark, root, package=EXAMPLE_PACKAGE, limit=100):
    return FR.frame_timeline(traces(spark, root), package, limit)


def fleet_jank_by_app(spark, root):
    return FR.fleet_jank_by_app(traces(spark, root))


def jank_trend_by_day(spark, root):
    return FR.jank_trend_by_day(traces(spark, root))


def worst_frames_fleet(spark, root, limit=100):
    return FR.worst_frames_fleet(traces(spark, root), limit)


def frame_deadline_misses(spark, root):
    return FR.frame_deadline_misses(traces(spark, root))


def approx_frame_percentiles(spark, root):
    return FR.approx_frame_percentiles(traces(spark, root))


def approx_traces_per_jank_type(spark, root):
    return FR.approx_traces_per_jank_type(traces(spark, root))


# Slices ---------------------------------------------------------------------

def long_main_thread_ops(spark, root, package=None, limit=25):
    return SL.long_main_thread_ops(traces(spark, root), package, limit)


def slow_binder_transactions(spark, root, package=None, limit=20):
    return SL.slow_binder_transactions(traces(spark, root), package, limit)


def render_buffer_waits(spark, root, package=None, limit=20):
    return SL.render_buffer_waits(traces(spark, root), package, limit)


def main_thread_blockers(spark, root, package=None, limit=30):
    return SL.main_thread_blockers(traces(spark, root), package, limit)


def binder_call_severity(spark, root, package=None, limit=20):
    return SL.binder_call_severity(traces(spark, root), package, limit)


def render_bottlenecks(spark, root, package=None, limit=15):
    return SL.render_bottlenecks(traces(spark, root), package, limit)


def gc_pauses(spark, root, package=None, limit=15):
    return SL.gc_pauses(traces(spark, root), package, limit)


def compositor_work(spark, root, limit=20):
    return SL.compositor_work(traces(spark, root), limit)


def gc_by_process(spark, root, limit=10):
    return SL.gc_by_process(traces(spark, root), limit)


def blocker_categories(spark, root):
    return SL.blocker_categories(traces(spark, root))


def render_waits_by_category(spark, root):
    return SL.render_waits_by_category(traces(spark, root))


def binder_severity_by_app(spark, root):
    return SL.binder_severity_by_app(traces(spark, root))


# System and drill-downs -----------------------------------------------------

def cpu_frequency_over_time(spark, root):
    return SY.cpu_frequency_over_time(traces(spark, root))


def cpu_frequency_summary(spark, root):
    return SY.cpu_frequency_summary(traces(spark, root))


def server_reply_work(spark, root, limit=20):
    return SY.server_reply_work(traces(spark, root), limit=limit)


def server_work_by_category(spark, root):
    return SY.server_work_by_category(traces(spark, root))


def thread_call_stack(spark, root, tid=EXAMPLE_TID, start_ns=EXAMPLE_START_NS,
                      end_ns=EXAMPLE_END_NS, longer_than_ns=500_000):
    return SY.thread_call_stack(traces(spark, root), tid, start_ns, end_ns, longer_than_ns)


def thread_states(spark, root, tid=EXAMPLE_TID, start_ns=EXAMPLE_START_NS,
                  end_ns=EXAMPLE_END_NS):
    return SY.thread_states(traces(spark, root), tid, start_ns, end_ns)


def binder_timeline(spark, root, start_ns=EXAMPLE_START_NS, end_ns=EXAMPLE_END_NS):
    return SY.binder_timeline(traces(spark, root), start_ns, end_ns)


def find_processes(spark, root, package=EXAMPLE_PACKAGE):
    return SY.find_processes(traces(spark, root), package)


def process_threads(spark, root, package=EXAMPLE_PACKAGE):
    return SY.process_threads(traces(spark, root), package)


def main_thread_state_time(spark, root):
    return SY.main_thread_state_time(traces(spark, root))


def blocked_function_time(spark, root):
    return SY.blocked_function_time(traces(spark, root))


def cpu_frequency_during_jank(spark, root):
    return SY.cpu_frequency_during_jank(traces(spark, root))


def janky_frame_blockers(spark, root):
    return SY.janky_frame_blockers(traces(spark, root))


def janky_frame_thread_states(spark, root):
    return SY.janky_frame_thread_states(traces(spark, root))


# Operators applied to whole tables ------------------------------------------

def filter_package(spark, root, package=EXAMPLE_PACKAGE):
    t = traces(spark, root)
    return t.dedupe(FL.filter_package(t.process, package), "trace_id", "upid")


def filter_janky(spark, root, include_stuffing=False):
    t = traces(spark, root)
    return t.dedupe(FL.filter_janky(t.actual_frame_timeline_slice, include_stuffing),
                  "trace_id", "id")


def filter_threads(spark, root, role="main", tid=None):
    t = traces(spark, root)
    return t.dedupe(FL.filter_threads(t.thread, role, tid), "trace_id", "utid")


def filter_slices(spark, root, longer_than_ns=2_000_000, max_depth=None, names=None,
                  patterns=SL.RENDER_BOTTLENECK_NAMES, exclude=None):
    t = traces(spark, root)
    return t.dedupe(FL.filter_slices(t.slice, longer_than_ns, max_depth, names, patterns,
                                   exclude), "trace_id", "id")


def filter_time_range(spark, root, start_ns=259_500_000_000_000,
                      end_ns=300_000_000_000_000):
    t = traces(spark, root)
    return t.dedupe(FL.filter_time_range(t.thread_state, start_ns, end_ns), "trace_id", "id")


def frames_with_process(spark, root):
    return J.frames_with_process(traces(spark, root))


def slices_with_thread(spark, root):
    return J.slices_with_thread(traces(spark, root))


def cpu_counters(spark, root, name="cpufreq"):
    return J.cpu_counters(traces(spark, root), name)


def child_slices(spark, root, longer_than_ns=50_000):
    return IV.child_slices(traces(spark, root), longer_than_ns=longer_than_ns)


def match_expected_frames(spark, root):
    return J.match_expected_frames(traces(spark, root))


def resolve_entity(spark, root, package=EXAMPLE_PACKAGE):
    return SY.resolve_package(traces(spark, root), package)


def slice_ancestors(spark, root):
    return IV.slice_ancestors(traces(spark, root))


def _distinct_slices(spark, root, column):
    return traces(spark, root).distinct_table("slice", column)


def classify_blocker(spark, root):
    return _distinct_slices(spark, root, "name").select(
        "trace_id", "id", "name", C.classify_blocker("name").alias("what_blocked"))


def classify_binder_severity(spark, root):
    return _distinct_slices(spark, root, "dur").select(
        "trace_id", "id", "dur", C.classify_binder_severity("dur").alias("severity"))


def classify_server_work(spark, root):
    return _distinct_slices(spark, root, "name").select(
        "trace_id", "id", "name", C.classify_server_work("name").alias("server_work"))


def classify_render_wait(spark, root):
    return _distinct_slices(spark, root, "name").select(
        "trace_id", "id", "name", C.classify_render_wait("name").alias("explanation"))


def describe_thread_state(spark, root):
    return traces(spark, root).distinct_table("thread_state", "state").select(
        "trace_id", "id", "state", C.describe_thread_state("state").alias("state_desc"))


def convert_units(spark, root):
    return _distinct_slices(spark, root, "dur").select(
        "trace_id", "id", "dur", U.convert_units("dur", "ms", whole=True).alias("dur_ms_whole"),
        U.convert_units("dur", "ms").alias("dur_ms"), U.convert_units("dur", "us").alias("dur_us"))


def format_quantity(spark, root):
    return _distinct_slices(spark, root, "dur").select(
        "trace_id", "id", "dur", U.format_quantity("dur").alias("whole_label"),
        U.format_quantity("dur", whole=False).alias("frac_label"))


def single_line(spark, root):
    return _distinct_slices(spark, root, "name").select(
        "trace_id", "id", "name", single_line_col("name").alias("operation"))


# Causes of jank --------------------------------------------------------------

def janky_frame_diagnosis(spark, root):
    return CA.janky_frame_diagnosis(traces(spark, root))


def janky_frame_cpus(spark, root):
    return CA.janky_frame_cpus(traces(spark, root, "sched"))


def cpu_contention(spark, root):
    return PT.cpu_contention(traces(spark, root, "sched"))


def jank_episodes(spark, root, gap_ms=100):
    return PT.jank_episodes(traces(spark, root), gap_ms)


def jank_suspects(spark, root):
    return PT.jank_suspects(traces(spark, root))


def main_thread_flame_graph(spark, root):
    return PT.main_thread_flame_graph(traces(spark, root))


def jank_rate_shifts(spark, root, out=None):
    from framewise.session import scratch_path

    return PT.save_jank_rate_shifts(traces(spark, root), out or scratch_path(spark, "jank-rate-shifts"))


def binder_pairs(spark, root):
    return CA.binder_pairs(traces(spark, root, "flow"))


def jank_by_server(spark, root):
    return CA.jank_by_server(traces(spark, root, "flow"))


# Sources --------------------------------------------------------------------

def load_traces(spark, root):
    return table_health(open_traces(spark, root, validate=True))


def trace_catalog(spark, root):
    return catalog_of(traces(spark, root))


EXAMPLE_SQL = ("SELECT trace_id, count(*) AS janky_frames, max(dur) AS worst_ns "
               "FROM actual_frame_timeline_slice "
               "WHERE jank_type IS NOT NULL AND jank_type <> 'None' AND dur > :min_dur "
               "GROUP BY trace_id")


def trace_sql(spark, root, sql=EXAMPLE_SQL, args=None):
    return sql_over(traces(spark, root), sql, args if args is not None else {"min_dur": 0})


def preview_table(spark, root, table="process", limit=10):
    return preview_of(traces(spark, root), table, limit)


__all__ = [name for name in dir() if not name.startswith("_")
           and name not in {"DataFrame", "SparkSession", "F", "annotations"}]


# Streaming ------------------------------------------------------------------
#
# Each job takes what has arrived under ``root`` since it last ran with the same
# folder ``at``, which holds its output and checkpoint, and returns the whole
# output so far as a batch DataFrame.  Without ``at``, it starts over in a new
# folder below the session's checkpoint folder.  Dumps come as the table
# ``gfx_dumps``, or with ``files`` as the text files that collectors drop under
# ``gfxdumps/``.  Run the pipelines with a trigger of some seconds to serve live data.

ONCE = {"availableNow": True}


def _dumps(spark, root, files):
    from framewise.streaming import pipelines as P

    return P.dump_file_stream(spark, root) if files else P.dump_table_stream(spark, root)


def _folder(spark, name, at):
    from framewise.session import scratch_path

    return (at or scratch_path(spark, name)).rstrip("/")


def _drain(query):
    from framewise.streaming.sinks import run_available

    run_available(query)


def _append(spark, stream, base, name="out"):
    """Append what has arrived to one output of a job and return all of it."""
    from framewise.streaming import pipelines as P

    _drain(P.start_append(stream, f"{base}/{name}", f"{base}/{name}_checkpoint", ONCE))
    return spark.read.schema(stream.schema).parquet(f"{base}/{name}")


def read_snapshots(spark, root, package=None, files=False, at=None):
    """Valid dumps; those whose path does not fit go to ``rejected`` below ``at``."""
    from framewise.streaming import pipelines as P

    base, dumps = _folder(spark, "snapshots", at), _dumps(spark, root, files)
    _append(spark, P.rejected(dumps), base, "rejected")
    return _append(spark, P.snapshots(dumps, package), base)


def parse_frame_stats(spark, root, package=None, files=False, at=None):
    from framewise.streaming import pipelines as P

    return _append(spark, P.frame_stats(_dumps(spark, root, files), package), _folder(spark, "frame-stats", at))


def live_jank_monitor(spark, root, package=None, files=False, at=None):
    from framewise.streaming import pipelines as P

    return _append(spark, P.monitor(_dumps(spark, root, files), package), _folder(spark, "monitor", at))


def live_fleet_jank(spark, root, window_minutes=5, files=False, at=None):
    """New and janky frames per app and window; dumps whose path does not fit go to ``rejected``."""
    from framewise.streaming import pipelines as P
    from framewise.streaming.sinks import read_summaries

    base, dumps = _folder(spark, "fleet-jank", at), _dumps(spark, root, files)
    _append(spark, P.rejected(dumps), base, "rejected")
    _drain(P.start_fleet_jank(dumps, f"{base}/out", f"{base}/out_checkpoint", window_minutes, ONCE))
    return P.fleet_jank(read_summaries(spark, f"{base}/out", P.DUMP_HOUR), window_minutes)


def running_frame_stats(spark, root, package=None, since_ns=None, at=None):
    from framewise.streaming import pipelines as P
    from framewise.streaming.sinks import read_summaries

    base, t = _folder(spark, "running-frame-stats", at), traces(spark, root)
    processes = t.dedupe(J.process_by_track(t).select("trace_id", "track_id", "process"),
                       "trace_id", "track_id")
    _drain(P.start_running_frame_stats(P.frame_stream(spark, root), processes, f"{base}/out",
                                       f"{base}/out_checkpoint", package, since_ns, ONCE))
    return read_summaries(spark, f"{base}/out", ["trace_id", "process"])


def snapshot_deltas(spark, root, files=False, at=None):
    from framewise.streaming import pipelines as P

    return P.snapshot_deltas(_append(spark, P.frame_stats(_dumps(spark, root, files)),
                                     _folder(spark, "snapshot-deltas", at)))


def latest_frame_stats(spark, root, files=False, at=None):
    from framewise.streaming import pipelines as P
    from framewise.streaming.sinks import read_upserts

    base = _folder(spark, "latest-frame-stats", at)
    _drain(P.start_upserts(P.latest_stats(P.frame_stats(_dumps(spark, root, files))), f"{base}/out",
                           f"{base}/out_checkpoint", ONCE))
    return read_upserts(spark, f"{base}/out", ["device_id", "package"])


# Reports and the fleet store ------------------------------------------------

def analysis_report(spark, root, package=None, out=None):
    from framewise.plans.reports import analysis_report as build
    from framewise.session import scratch_path

    return build(traces(spark, root), out or scratch_path(spark, "analysis-report"), package)


def diagnosis_report(spark, root, package=None, out=None):
    from framewise.plans.reports import diagnosis_report as build
    from framewise.session import scratch_path

    return build(traces(spark, root), out or scratch_path(spark, "diagnosis-report"), package)


def store_traces(spark, root, store=None):
    from framewise.session import scratch_path
    from framewise.sources.store import store_traces as store_of

    return store_of(traces(spark, root), store or scratch_path(spark, "trace-store"))


def compact_store(spark, store):
    """Rewrite a store in place, and count what it then holds per table and day."""
    from framewise.sources import store as S

    S.compact_store(spark, store)
    S.remove_retired(spark, store)
    return S.store_by_day(spark, store)


def refresh_fleet_report(spark, root, store=None):
    from framewise.session import scratch_path
    from framewise.sources.fleet_report import refresh_fleet_report as refresh

    return refresh(traces(spark, root), store or scratch_path(spark, "trace-store"))


__all__ = [name for name in dir() if not name.startswith("_")
           and name not in {"DataFrame", "SparkSession", "F", "annotations"}]
