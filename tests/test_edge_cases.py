"""Hand-computed cases for thresholds, rules, ties and odd values."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from framewise.functions import classify as C
from framewise.functions import units as U
from framewise.operators import filters as FL
from framewise.operators.intervals import child_slices, slice_ancestors
from framewise.operators.joins import match_expected_frames
from framewise.plans import frames as FR
from framewise.plans import slices as SL
from framewise.plans import system as SY
from tests.helpers import app, frame, make_traces, rows

T = "t_20240301_120000"


def test_strict_and_any_jank(spark):
    types = ["None", None, "Buffer Stuffing", "App Deadline Missed, Buffer Stuffing"]
    t = make_traces(spark, actual_frame_timeline_slice=[
        frame(T, i, 1_000_000, jt) for i, jt in enumerate(types)])
    frames = t.actual_frame_timeline_slice
    strict = {r.jank_type for r in FL.filter_janky(frames).collect()}
    anyj = {r.jank_type for r in FL.filter_janky(frames, include_stuffing=True).collect()}
    assert strict == {"App Deadline Missed, Buffer Stuffing"}
    assert anyj == {"Buffer Stuffing", "App Deadline Missed, Buffer Stuffing"}


def test_package_pattern_wildcards(spark):
    t = make_traces(spark, process=[(T, i, i, n) for i, n in
                                    enumerate(["a_b", "AxB", "ab", None])])
    kept = {r.name for r in FL.filter_package(t.process, "a_b").collect()}
    assert kept == {"a_b", "AxB"}
    assert FL.filter_package(t.process, None).count() == 4
    assert FL.filter_package(t.process, "").count() == 4


def test_time_range_is_on_start(spark):
    df = spark.createDataFrame([(9, 5), (10, 1), (20, 1), (21, 1)], "ts long, dur long")
    assert sorted(r.ts for r in FL.filter_time_range(df, 10, 20).collect()) == [10, 20]


def test_jank_by_type_example_and_unknown_track(spark):
    proc, track = app(T)
    t = make_traces(spark, process=proc, process_track=track, actual_frame_timeline_slice=[
        frame(T, 1, 1_900_000, "App Deadline Missed"),
        frame(T, 2, 2_900_000, "App Deadline Missed"),
        frame(T, 2, 2_900_000, "App Deadline Missed"),  # an exact repeated row
        frame(T, 3, 7_000_000, "Display HAL", track=99)])
    by_type = {r.jank_type: r for r in FR.jank_by_type(t).collect()}
    r = by_type["App Deadline Missed"]
    assert (r["count"], r.total_ms, r.avg_ms, r.max_ms) == (2, 4, 2.4, 2)
    assert "Display HAL" in by_type
    causes = {r.cause for r in FR.jank_root_causes(t).collect()}
    assert causes == {"App Deadline Missed"}


def test_truncated_versus_raw_total_ordering(spark):
    procs = [(T, 1, 100, "a"), (T, 2, 200, "b")]
    tracks = [(T, 10, 1), (T, 20, 2)]
    t = make_traces(spark, process=procs, process_track=tracks, actual_frame_timeline_slice=[
        frame(T, 1, 5_100_000, "App Deadline Missed", track=10),
        frame(T, 2, 5_900_000, "App Deadline Missed", track=20)])
    by_process = [r.process for r in FR.jank_by_process(t).orderBy("rank").collect()]
    overview = [r.app for r in FR.jank_overview(t).orderBy("rank").collect()]
    assert by_process == ["a", "b"]
    assert overview == ["b", "a"]


def _slice_world(spark, slices, thread_name="main", main=1, process="com.example.app",
                 extra_process=()):
    return make_traces(
        spark, process=[(T, 1, 1000, process), *extra_process],
        thread=[(T, 1, 1000, 1, thread_name, main)], thread_track=[(T, 50, 1)],
        slice=[(T, i, 50, ts, dur, name, depth) for i, ts, dur, name, depth in slices])


def test_gc_totals_and_pauses_differ(spark):
    t = _slice_world(spark, [(1, 0, 1_000_000, "young collection", 0),
                             (2, 10, 300_000, "GC", 0)])
    totals = SL.gc_by_process(t).collect()
    assert totals[0].gc_count == 2
    assert SL.gc_pauses(t).count() == 0


def test_cpu_frequency_labels(spark):
    t = make_traces(spark, cpu_counter_track=[(T, 7, 0, "cpufreq")],
                    counter=[(T, 1, 0, 7, 300_000.0), (T, 2, 1, 7, 1_805_900.0)])
    r = SY.cpu_frequency_summary(t).collect()[0]
    assert (r.min_freq, r.max_freq, r.avg_freq) == ("300 MHz", "1805 MHz", "1052 MHz")


def test_long_ops_threshold_and_single_line(spark):
    t = _slice_world(spark, [(1, 0, 5_000_000, "a", 0), (2, 10, 5_000_001, "two\nlines", 0)])
    out = rows(SL.long_main_thread_ops(t).select("id", "dur_ms", "operation"))
    assert out == [(2, 5, "two lines")]


def test_depth_rules_of_ops_and_blockers(spark):
    t = _slice_world(spark, [(1, 0, 6_000_000, "activityStart", 0),
                             (2, 10, 6_000_000, "inflate", 1)])
    assert [r.id for r in SL.long_main_thread_ops(t).collect()] == [1]
    assert [r.id for r in SL.main_thread_blockers(t).collect()] == [2]


def test_binder_severity_bands(spark):
    ms = 1_000_000
    t = _slice_world(spark, [(i, i * 100 * ms, d, "binder transaction", 0) for i, d in
                             enumerate([3 * ms, 8 * ms, 15 * ms, 15 * ms + 1])])
    got = {r.blocked_for: r.severity for r in SL.binder_call_severity(t).collect()}
    assert got == {"8.0ms": "* MODERATE — contributes to frame drops *",
                   "15.0ms": "** HIGH — may cause visible jank **",
                   "15.000001ms": "*** CRITICAL — likely WM lock or activity start ***"}


def test_render_wait_pattern_sets(spark):
    ms = 1_000_000
    t = _slice_world(spark, [(1, 0, 3 * ms, "postAndWait", 0),
                             (2, 10 * ms, 3 * ms, "GPU upload", 0),
                             (3, 20 * ms, 3 * ms, "waitForFence", 0)],
                     thread_name="RenderThread", main=0)
    assert {r.id for r in SL.render_buffer_waits(t).collect()} == {1, 3}
    bottlenecks = {r.id: r.explanation for r in SL.render_bottlenecks(t).collect()}
    assert set(bottlenecks) == {2, 3}
    assert bottlenecks[3] == ""


def test_classifier_examples(spark):
    df = spark.createDataFrame([("inflate GC",), ("logcat",), ("SharedPreferences lock",),
                                ("Binder Transaction",), (None,)], "name string")
    got = [r.w for r in df.select(C.classify_blocker("name").alias("w")).collect()]
    assert got == ["LAYOUT INFLATE — inflate GC", "GARBAGE COLLECTION — logcat",
                   "LOCK CONTENTION — SharedPreferences lock", "Binder Transaction", None]
    waits = spark.createDataFrame([("dequeueBuffer",), ("waitForGpuCompletion",),
                                   ("Vulkan flush",), (None,)], "name string")
    got = [r.e for r in waits.select(C.classify_render_wait("name").alias("e")).collect()]
    assert [g.split(" — ")[0] for g in got] == ["BUFFER FULL", "GPU BEHIND",
                                                "GPU COMMAND FLUSH", ""]
    kids = spark.createDataFrame([(None,), ("IPower::setMode",), ("checkPermission",)],
                                 "name string")
    got = [r.s for r in kids.select(C.classify_server_work("name").alias("s")).collect()]
    assert got == ["(untraced CPU work — likely WM lock held or ActivityStarter)",
                   "Power HAL mode change", "checkPermission"]


def test_fractional_and_whole_labels(spark):
    df = spark.createDataFrame([(4_500_000,), (4_000_000,), (1,), (-1,), (12_999_999,)],
                               "dur long")
    got = [(r.w, r.f) for r in df.select(U.format_quantity("dur").alias("w"),
                                         U.format_quantity("dur", whole=False).alias("f"))
           .collect()]
    assert got == [("4ms", "4.5ms"), ("4ms", "4.0ms"), ("0ms", "0.000001ms"),
                   ("0ms", "-0.000001ms"), ("12ms", "12.999999ms")]


def test_child_slice_edges(spark):
    t = make_traces(spark, slice=[
        (T, 1, 50, 1000, 1_000_000, "parent", 0),
        (T, 2, 50, 1000, 100_000, "starts with parent", 1),
        (T, 3, 50, 1_001_000, 100_000, "starts at parent end", 1),
        (T, 4, 50, 2000, 50_000, "exactly the floor", 1),
        (T, 5, 50, 3000, 100_000, "two levels down", 2),
        (T, 6, 60, 1000, 1_000_000, "parent2", 0),
        (T, 7, 60, 900_000, 5_000_000, "outlasts its parent", 1)])
    pairs = {(r.parent_id, r.child_id) for r in child_slices(t).collect()}
    assert (1, None) in pairs and (6, 7) in pairs
    assert not any(p == 1 and c is not None for p, c in pairs)


def test_ancestors_across_a_missing_level(spark):
    # Depth 2 and 3 slices on a track with no depth-1 slice: the chain breaks,
    # so they keep a NULL root while the depth-0 slice is its own root.
    t = make_traces(spark, slice=[
        (T, 1, 50, 1000, 1_000_000, "top", 0),
        (T, 2, 50, 2000, 100_000, "orphan", 2),
        (T, 3, 50, 3000, 10_000, "below orphan", 3),
        (T, 3, 50, 3000, 10_000, "below orphan", 3)])
    got = sorted(rows(slice_ancestors(t).select("id", "depth", "parent_id", "root_id",
                                                 "root_name")))
    assert got == [(1, 0, None, 1, "top"), (2, 2, None, None, None),
                   (3, 3, 2, None, None)]
    assert slice_ancestors(make_traces(spark)).count() == 0


def test_server_replies_collapse_by_start(spark):
    ms = 1_000_000
    t = make_traces(
        spark, process=[(T, 1, 1500, "system_server")],
        thread=[(T, 1, 1500, 1, "binder:1500_1", 0), (T, 2, 1501, 1, "binder:1500_2", 0)],
        thread_track=[(T, 50, 1), (T, 51, 2)],
        slice=[(T, 1, 50, 1000, 4 * ms, "binder reply", 0),
               (T, 2, 51, 1000, 6 * ms, "binder reply", 0)])
    out = rows(SY.server_reply_work(t).select("reply_dur", "server_work"))
    assert out == [("6.0ms", "(untraced CPU work — likely WM lock held or ActivityStarter)")]
    no_server = make_traces(spark, process=[(T, 1, 1500, "not_the_server")],
                            thread=[(T, 1, 1500, 1, "b", 0)], thread_track=[(T, 50, 1)],
                            slice=[(T, 1, 50, 1000, 4 * ms, "binder reply", 0)])
    assert SY.server_reply_work(no_server).count() == 0


def test_shared_tid_lookups(spark):
    t = make_traces(
        spark, process=[(T, 1, 1000, "app")],
        thread=[(T, 1, 1601, 1, "a", 0), (T, 2, 1601, 1, "b", 0)],
        thread_track=[(T, 50, 1), (T, 51, 2)],
        slice=[(T, 1, 50, 100, 600_000, "x", 0), (T, 2, 51, 200, 600_000, "y", 0)],
        thread_state=[(T, 1, 1, 100, 10, "S", None, None), (T, 2, 2, 200, 10, "R", None, None)])
    assert SY.thread_call_stack(t, 1601).count() == 2
    states = rows(SY.thread_states(t, 1601).select("id", "state_desc"))
    assert states == [(1, "Sleeping (waiting for event/lock)")]


def test_repeated_frame_keys_multiply(spark):
    t = make_traces(
        spark,
        expected_frame_timeline_slice=[(T, 1, 1, 0, 16, "42"), (T, 2, 1, 0, 16, "42")],
        actual_frame_timeline_slice=[frame(T, 3, 5, "None", name="42"),
                                     frame(T, 4, 5, "None", name="42")])
    assert match_expected_frames(t).count() == 4


def _nested(spark):
    """Made-up slices (id, ts, dur, depth) of one track, some without an id, a start or a duration."""
    ms = 1_000_000
    given = [(1, 0, 400 * ms, 0), (2, 260 * ms, 90 * ms, 1), (2, 260 * ms, 90 * ms, 1), (3, 330 * ms, 200 * ms, 2),
             (4, 450 * ms, 300 * ms, 0), (5, 600 * ms, -1, 0), (None, 451 * ms, 2 * ms, 1), (None, 700 * ms, 2 * ms, 1),
             (None, 10 * ms, 2 * ms, 1), (6, None, 5 * ms, 1), (7, 20 * ms, None, 1)]
    return make_traces(spark, slice=[("t", i, 1, ts, dur, f"at {ts}", depth) for i, ts, dur, depth in given])


def test_children_in_later_buckets_and_rows_without_ids(spark):
    ms = 1_000_000
    got = [(r.parent_id, r.child_id, r.child_ts) for r in child_slices(_nested(spark)).collect()]
    assert Counter(got) == Counter([
        (1, 2, 260 * ms), (2, 3, 330 * ms), (3, None, None), (4, None, 451 * ms), (5, None, None),
        (None, None, None), (7, None, None)])
