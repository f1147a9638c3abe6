"""Patterns of jank over many frames: hand-computed cases and the operator that looks past neighbours."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from framewise.model import TRACE_SCHEMAS
from framewise.operators.timelines import best_beyond
from framewise.plans import patterns as PT
from tests.conftest import assert_same_rows
from tests.helpers import app, frame, make_traces, rows, thread_rows

T = "t_20240301_120000"
APP = "com.example.app"
JANK = "App Deadline Missed"
MS = 1_000_000


@pytest.mark.parametrize("ahead", [False, True])
def test_best_beyond_equals_one_window_over_the_group(spark, ahead):
    rng = random.Random(7)
    data = [(rng.choice("xyz"), rng.choice([rng.randint(0, 300), rng.randint(5000, 9000)]), i,
             rng.choice([None, rng.randint(0, 99)])) for i in range(400)]
    df = spark.createDataFrame(data + data[:40], "g string, ts long, id long, value int")
    stretch = F.call_function("div", F.col("ts"), F.lit(100))
    got = best_beyond(df, ["g"], ["ts", "id"], stretch, "value", "best", ahead)
    w = Window.partitionBy("g").orderBy("ts", "id")
    w = w.rowsBetween(1, Window.unboundedFollowing) if ahead else w.rowsBetween(Window.unboundedPreceding, -1)
    want = df.distinct().withColumn("best", (F.min if ahead else F.max)("value").over(w))
    columns = ["g", "ts", "id", "value", "best"]
    assert_same_rows(rows(got.select(*columns)), rows(want.select(*columns)))


def test_episodes_join_frames_at_most_the_gap_apart(spark):
    proc, track = app(T)
    frames = [frame(T, 1, 50 * MS, JANK, ts=0), frame(T, 2, 10 * MS, JANK, ts=20 * MS),  # inside frame 1
              frame(T, 3, 50 * MS, JANK, ts=150 * MS),           # exactly 100 ms after frame 1
              frame(T, 4, 5 * MS, "None", ts=250 * MS),          # smooth frames neither bridge nor end
              frame(T, 5, 30 * MS, JANK, ts=300 * MS + 1),       # 1 ns too late
              frame(T, 6, 2_000 * MS, JANK, ts=5_000 * MS), frame(T, 7, 10 * MS, JANK, ts=7_050 * MS)]
    t = make_traces(spark, process=proc, process_track=track, actual_frame_timeline_slice=frames + frames[:2])
    got = sorted(rows(PT.jank_episodes(t)), key=lambda r: r[-1])
    assert got == [
        (T, 1, 5_000 * MS, 7_060 * MS, APP, 2, 2_010 * MS, 6, 1),
        (T, 1, 0, 200 * MS, APP, 3, 100 * MS, 1, 2),
        (T, 1, 300 * MS + 1, 330 * MS + 1, APP, 1, 30 * MS, 5, 3)]
    assert PT.jank_episodes(t, gap_ms=99).count() == 4
    assert rows(PT.jank_episodes(make_traces(spark))) == []


def test_suspects_take_more_of_janky_frames(spark):
    proc, track = app(T)
    main, worker = thread_rows(T, 1, 11, 1, "main", 1, 20), thread_rows(T, 2, 12, 1, "worker", 0, 21)
    frames = [frame(T, 1, 100, JANK, ts=1000), frame(T, 2, 300, JANK, ts=2000), frame(T, 3, 50, "None", ts=3000),
              frame(T, 4, 50, "Buffer Stuffing", ts=4000)]
    slices = [(T, 1, 20, 1000, 80, "load 12\nof 7", 0), (T, 2, 20, 1020, 20, "load 3 of 7", 1),  # nested: once
              (T, 3, 20, 3040, 100, "load 9 of 9", 0), (T, 4, 20, 4000, 50, "stuffed", 0),
              (T, 5, 21, 2000, 300, "elsewhere", 0)]
    t = make_traces(spark, process=proc, process_track=track, thread=main[0] + worker[0],
                    thread_track=main[1] + worker[1], slice=slices, actual_frame_timeline_slice=frames)
    [got] = rows(PT.jank_suspects(t))
    assert got[:4] == (APP, "load # of #", 1, 1)
    assert got[4:] == pytest.approx((80 / 400, 10 / 50, 0.0))
    janky_only = make_traces(spark, process=proc, process_track=track, thread=main[0], thread_track=main[1],
                             slice=slices, actual_frame_timeline_slice=frames[:2])
    assert rows(PT.jank_suspects(janky_only)) == [(APP, "load # of #", 1, 0, 80 / 400, None, None)]


def test_rate_shift_is_the_day_that_explains_most(spark, tmp_path):
    janky_of_ten = {"a_20240301_120000": 1, "a_20240302_120000": 1, "a_20240305_120000": 6, "a_20240306_120000": 6,
                    "undated": 10}
    proc, track, frames = [], [], []
    for trace, janky in janky_of_ten.items():
        p, k = app(trace)
        proc, track = proc + p, track + k
        frames += [frame(trace, i, 10, JANK if i < janky else "None") for i in range(10)]
    once = app("b_20240301_120000", name="seen.once")
    t = make_traces(spark, process=proc + once[0], process_track=track + once[1],
                    actual_frame_timeline_slice=frames + [frame("b_20240301_120000", 1, 10, JANK)])
    [got] = PT.save_jank_rate_shifts(t, str(tmp_path)).collect()

    def fit(j, n):
        return j * math.log(j / n) + (n - j) * math.log((n - j) / n)
    assert (got.process, str(got.shift_date)) == (APP, "2024-03-05")
    assert got.score == pytest.approx(fit(2, 20) + fit(12, 20) - fit(14, 40), abs=1e-6)
    assert got[3:] == (20, 2, 10.0, 20, 12, 60.0)
    assert rows(spark.read.parquet(f"{tmp_path}/undated_traces")) == [("undated", 10)]


def test_flame_graph_own_time(spark):
    proc, _ = app(T)
    main = thread_rows(T, 1, 11, 1, "main", 1, 20)
    slices = [(T, 1, 20, 0, 100, "frame 1", 0), (T, 2, 20, 10, 40, "draw", 1),
              (T, 3, 20, 30, 40, None, 1),                       # overlaps its neighbour by 20
              (T, 4, 20, 90, 50, "draw", 1),                     # outlasts its parent by 40
              (T, 5, 20, 200, -1, "frame 2", 0), (T, 6, 20, 210, 5, "draw", 1),  # below an open slice
              (T, 7, 20, 212, 1, "a\nb", 2),
              (T, 8, 20, 150, 7, "lost", 3)]                     # its parents are missing
    t = make_traces(spark, process=proc, thread=main[0], thread_track=main[1], slice=slices + slices[:3])
    got = {r[1]: r[2:] for r in rows(PT.main_thread_flame_graph(t))}
    assert got == {"frame #": (1, 100, 30), "frame #;draw": (3, 95, 94), "frame #;(no name)": (1, 40, 40),
                   "frame #;draw;a b": (1, 1, 1), "lost": (1, 7, 7)}
    assert rows(PT.main_thread_flame_graph(make_traces(spark))) == []


def test_rivals_for_the_cpu(spark):
    proc, track = app(T)
    proc = proc + [(T, 2, 700, "noisy"), (T, 3, 0, "swapper")]
    threads = [thread_rows(T, 1, 11, 1, "main", 1, 20), thread_rows(T, 2, 12, 2, "n1", 0, 21),
               thread_rows(T, 3, 13, 2, "n2", 0, 22), thread_rows(T, 4, 0, 3, "idle", 0, 23)]
    frames = [frame(T, 1, 100, JANK, ts=1000), frame(T, 2, 100, JANK, ts=1100), frame(T, 3, 90, "None", ts=1300)]
    states = [(T, 1, 1050, 100, "R", 1), (T, 2, 1160, 10, "S", 1), (T, 3, 1190, 5, "R+", 1)]
    sched = [(T, 1, 900, 200, 4, 2),      # until 1100: 50 ns of the wait in frame 1
             (T, 2, 1080, 40, 4, 3),      # same process, 20 ns later than thread 2: frame 2
             (T, 3, 1120, 10, 4, 4),      # idle
             (T, 4, 1130, 15, 4, 99),     # an unknown thread
             (T, 5, 1000, 200, 5, 2),     # another CPU
             (T, 6, 1150, 10, 4, 1)]      # the main thread gets CPU 4; the last wait never ends
    made = make_traces(spark, process=proc, process_track=track, thread=[r for th in threads for r in th[0]],
                       actual_frame_timeline_slice=frames, sched=sched + sched[:2],
                       thread_state=[_state(*s) for s in states])
    assert_same_rows(rows(PT.cpu_contention(made)), [(APP, "noisy", 2, 70), (APP, None, 1, 15)])


def _state(trace, id_, ts, dur, state, utid):
    """A thread_state row; columns not named here are NULL."""
    named = {"trace_id": trace, "id": id_, "ts": ts, "dur": dur, "state": state, "utid": utid}
    return tuple(named.get(c) for c in TRACE_SCHEMAS["thread_state"].names)
