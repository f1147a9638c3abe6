"""Causes of janky frames and the timeline operators below them: brute force and hand-computed cases."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from framewise.operators.timelines import covered_time, held_values, with_neighbour
from framewise.plans import causes as CA
from framewise.plans import system as SY
from tests.conftest import assert_same_rows
from tests.helpers import app, frame, make_traces, rows, thread_rows

T = "t_20240301_120000"
JANK = "App Deadline Missed"


def test_covered_time_against_a_sweep(spark):
    rng = random.Random(3)
    spans = [(f"k{rng.randint(0, 2)}", i, s := rng.randint(0, 900), s + rng.randint(1, 300)) for i in range(60)]
    work = [(f"k{rng.randint(0, 2)}", rng.choice("ab"), s := rng.randint(0, 1100), s + rng.randint(1, 150))
            for _ in range(120)]
    work += work[:20]  # repeated rows
    got = covered_time(spark.createDataFrame(spans, "key string, id long, start long, end long"),
                       spark.createDataFrame(work, "key string, kind string, start long, end long"),
                       ["key"], ["a", "b"], bucket_ns=100)
    want = []
    for key, i, start, end in spans:
        busy = {kind: {ns for k, w, a, b in work if k == key and w == kind for ns in range(a, b)} for kind in "ab"}
        want.append((key, i, start, end, *[len(busy[k] & set(range(start, end))) for k in "ab"]))
    assert_same_rows(rows(got), want)


@pytest.mark.parametrize("ahead", [False, True])
def test_neighbour_equals_one_window_over_the_group(spark, ahead):
    rng = random.Random(5)
    data = [(rng.choice("xyz"), rng.choice([rng.randint(0, 300), rng.randint(5000, 9000)]), i, rng.random())
            for i in range(500)]
    df = spark.createDataFrame(data + data[:50], "g string, ts long, id long, value double")
    stretch = F.call_function("div", F.col("ts"), F.lit(100))
    got = with_neighbour(df, ["g"], ["ts", "id"], stretch, ["id", "value"], "near", ahead)
    w = Window.partitionBy("g").orderBy("ts", "id")
    step = F.lead if ahead else F.lag
    want = df.distinct().withColumn("near", step(F.struct("id", "value")).over(w))
    flat = ["g", "ts", "id", "value", "near.id", "near.value"]
    assert_same_rows(rows(got.select(*flat)), rows(want.select(*flat)))


def _cpu(samples, cpu=0, track=50):
    """cpu_counter_track and counter rows; ``samples`` are (ts, kHz)."""
    return {"cpu_counter_track": [(T, track, cpu, "cpufreq")],
            "counter": [(T, i, ts, track, float(khz)) for i, (ts, khz) in enumerate(samples)]}


def test_mean_frequency_is_weighted_by_time(spark):
    ms = 1_000_000
    steps = [(0, 300_000), (ms, 1_800_000), (4 * ms, 600_000)]
    assert rows(SY.cpu_frequency_over_time(make_traces(spark, **_cpu(steps)))) == [(T, 0, 4 * ms, 1425.0)]
    again = steps[:2] + [(2 * ms, 1_800_000)] + steps[2:]  # repeats the value in force
    assert rows(SY.cpu_frequency_over_time(make_traces(spark, **_cpu(again)))) == [(T, 0, 4 * ms, 1425.0)]
    assert rows(SY.cpu_frequency_over_time(make_traces(spark, **_cpu(steps[:1])))) == [(T, 0, 0, None)]


def test_value_holds_over_long_gaps_and_ties_go_to_the_highest_id(spark):
    df = spark.createDataFrame([("a", 1, 5, 1.0), ("a", 2, 5, 2.0), ("a", 3, 9_000_000_000, 3.0)],
                               "key string, id long, ts long, value double")
    got = {r.id: r.until for r in held_values(df, ["key"]).collect()}
    assert got == {1: 5, 2: 9_000_000_000, 3: None}


def test_frame_cpus_with_time_before_the_first_sample(spark):
    proc, track = app(T)
    main, render = thread_rows(T, 1, 11, 1, "main", 1, 20), thread_rows(T, 2, 12, 1, "RenderThread", 0, 21)
    other = thread_rows(T, 3, 13, 1, "worker", 0, 22)
    frames = [frame(T, 1, 100_000_000, JANK, ts=1000), frame(T, 2, 50, "None", ts=1000)]
    sched = [(T, 1, 500, 1500, 0, 1),            # the frame has 1000 ns of this run
             (T, 1, 500, 1500, 0, 1),            # an exact repeated row
             (T, 2, 3000, 80_000_000, 0, 2),
             (T, 3, 2000, 400, 1, 1),            # on a CPU without samples
             (T, 4, 2000, 400, 2, 3),            # another thread
             (T, 5, 90_000_000, -1, 0, 1)]       # still open
    t = make_traces(spark, process=proc, process_track=track, thread=main[0] + render[0] + other[0],
                    actual_frame_timeline_slice=frames, sched=sched,
                    **_cpu([(1500, 1_000_000), (40_003_000, 2_000_000)]))
    got = {r.cpu: r for r in CA.janky_frame_cpus(t).collect()}
    assert set(got) == {0, 1}
    assert got[0].run_ns == 80_001_000
    # 500 ns before the first sample are left out of the mean.
    known = 500 + 40_000_000 + 40_000_000
    assert got[0].avg_mhz == pytest.approx((1000 * (500 + 40_000_000) + 2000 * 40_000_000) / known, rel=1e-12)
    assert (got[1].run_ns, got[1].avg_mhz) == (400, None)


def _calls_and_replies(spark, flow, frames=()):
    """An app whose main thread makes calls 1 to 3; a server whose thread has replies 11 and 12."""
    proc, track = app(T)
    proc = proc + [(T, 2, 500, "system_server")]
    main, server = thread_rows(T, 1, 11, 1, "main", 1, 20), thread_rows(T, 2, 12, 2, "binder:5", 0, 21)
    call = "binder transaction"
    slices = [(T, 1, 20, 1000, 900, call, 0), (T, 2, 20, 3000, 100, call, 0), (T, 3, 20, 5000, -1, call, 0),
              (T, 4, 20, 6000, 10, "draw", 0), (T, 11, 21, 1100, 200_000, "binder reply", 0),
              (T, 12, 21, 3010, 50, "binder reply", 0), (T, 13, 21, 1200, 100_000, "relayoutWindow", 1)]
    return make_traces(spark, process=proc, process_track=track, thread=main[0] + server[0],
                       thread_track=main[1] + server[1], slice=slices + slices[:1], flow=flow,
                       actual_frame_timeline_slice=list(frames))


def test_every_call_appears_once_per_reply(spark):
    # Call 2 has two replies, link (1, 4) leads elsewhere, (3, 99) leads out of the export.
    t = _calls_and_replies(spark, [(T, 1, 4), (T, 2, 11), (T, 2, 12), (T, 2, 12), (T, 3, 99)])
    got = sorted((r.call_id, r.reply_id, r.server_process, r.server_thread) for r in
                 CA.binder_pairs(t).na.fill(0, ["reply_id"]).collect())
    assert got == [(1, 0, None, None), (2, 11, "system_server", "binder:5"), (2, 12, "system_server", "binder:5"),
                   (3, 0, None, None)]


def test_waits_on_a_server_are_not_counted_twice(spark):
    frames = [frame(T, 1, 500, JANK, ts=800), frame(T, 2, 1000, JANK, ts=1300), frame(T, 3, 50, "None", ts=1000)]
    # Call 1 overlaps both janky frames: 300 ns of the first, 600 ns of the second.
    t = _calls_and_replies(spark, [(T, 1, 11), (T, 1, 11), (T, 2, 12)], frames)
    assert rows(CA.jank_by_server(t)) == [("com.example.app", "system_server", "Window relayout", 2, 1, 900)]
    # With both replies, each kind of work has the call once.
    t = _calls_and_replies(spark, [(T, 1, 11), (T, 1, 12)], frames)
    assert sorted(r[3:] for r in rows(CA.jank_by_server(t))) == [(2, 1, 900), (2, 1, 900)]
