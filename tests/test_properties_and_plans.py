"""Laws the queries obey, brute-force checks of the interval joins and the
ranking, streaming restarts, and the shape of the physical plans."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from framewise import jobs
from framewise.model import TRACE_TABLES, TraceSet
from framewise.operators.intervals import samples_in_intervals, slice_parents
from framewise.operators.ranking import number_rows
from framewise.plans import frames as FR
from framewise.plans import slices as SL
from framewise.plans import system as SY
from framewise.sources.traces import TraceTableError, load_traces
from tests.conftest import assert_same_rows
from tests.helpers import make_traces, rows


@pytest.fixture(scope="module")
def small(spark, small_root):
    return load_traces(spark, small_root)


def _split(t: TraceSet, keep) -> TraceSet:
    return TraceSet({n: t.table(n).filter(keep) for n in TRACE_TABLES})


def test_traces_alone_equal_traces_together(small):
    ids = sorted(r.trace_id for r in small.process.select("trace_id").distinct().collect())
    half = F.col("trace_id").isin(ids[: len(ids) // 2])
    whole = rows(FR.jank_by_type(small))
    parts = rows(FR.jank_by_type(_split(small, half))) + rows(FR.jank_by_type(_split(small, ~half)))
    assert_same_rows(parts, whole, "jank_by_type split")
    whole = rows(SL.main_thread_blockers(small))
    parts = (rows(SL.main_thread_blockers(_split(small, half)))
             + rows(SL.main_thread_blockers(_split(small, ~half))))
    assert_same_rows(parts, whole, "main_thread_blockers split")


def test_repartitioning_changes_nothing(small):
    shuffled = TraceSet({n: small.table(n).repartition(7) for n in TRACE_TABLES})
    for query in (SY.server_reply_work, FR.janky_frames, SY.janky_frame_blockers):
        assert_same_rows(rows(query(shuffled)), rows(query(small)), query.__name__)


def test_strict_is_subset_and_top_k_is_prefix(small):
    strict = {(r.trace_id, r.id) for r in
              FR._strict_frames(small).select("trace_id", "id").collect()}
    anyj = {(r.trace_id, r.id) for r in
            FR._strict_frames(small, include_stuffing=True).select("trace_id", "id").collect()}
    assert strict <= anyj
    top5 = {(r.trace_id, r.rank, r.id) for r in FR.janky_frames(small, limit=5).collect()}
    top6 = {(r.trace_id, r.rank, r.id) for r in FR.janky_frames(small, limit=6).collect()}
    assert top5 <= top6


def test_number_rows_matches_a_single_window(spark):
    rng = random.Random(7)
    data = [(f"t{rng.randint(0, 3)}", i, rng.randint(0, 5_000_000_000)) for i in range(3000)]
    data += data[:200]  # repeated copies
    df = spark.createDataFrame(data, "trace_id string, id long, ts long")
    got = number_rows(df, ["trace_id"], [F.col("ts"), F.col("id")],
                      F.call_function("div", F.col("ts"), F.lit(1_000_000_000)), ["id"])
    want = (df.dropDuplicates(["trace_id", "id"])
            .withColumn("rank", F.row_number().over(
                Window.partitionBy("trace_id").orderBy("ts", "id")).cast("int")))
    assert_same_rows(rows(got.select("trace_id", "id", "ts", "rank")),
                     rows(want.select("trace_id", "id", "ts", "rank")), "number_rows")


def test_slice_parents_against_brute_force(spark):
    rng = random.Random(3)
    data, i = [], 0
    for track in (1, 2):
        ts = 0
        for _ in range(60):
            dur = rng.choice([-1, 0, rng.randint(1, 120_000_000)])
            data.append(("t", i, track, ts, dur, f"s{i}", rng.randint(0, 2)))
            i += 1
            ts += rng.randint(0, 40_000_000)
    t = make_traces(spark, slice=data)
    got = {(r.id, r.parent_id) for r in slice_parents(t, bucket_ns=10_000_000).collect()}
    pdf = pd.DataFrame(data, columns=["trace_id", "id", "track_id", "ts", "dur", "name", "depth"])
    want = set()
    for s in pdf.itertuples():
        cand = pdf[(pdf.track_id == s.track_id) & (pdf.depth == s.depth - 1) & (pdf.ts <= s.ts)
                   & ((pdf.dur == -1) | (s.ts < pdf.ts + pdf.dur))]
        best = None
        if s.depth > 0 and len(cand):
            best = int(cand.sort_values(["ts", "id"], ascending=[False, True]).iloc[0].id)
        want.add((s.id, best))
    assert got == want


def test_samples_in_intervals_against_brute_force(spark):
    rng = random.Random(5)
    iv = [("t", s, s + rng.randint(1, 90_000_000))
          for s in (rng.randint(0, 2_000_000_000) for _ in range(40))]
    pts = [("t", i, rng.randint(0, 2_100_000_000)) for i in range(400)]
    got = {r.id for r in samples_in_intervals(
        spark.createDataFrame(pts, "trace_id string, id long, ts long"),
        spark.createDataFrame(iv, "trace_id string, start long, end long"),
        bucket_ns=7_000_000).collect()}
    want = {i for _, i, ts in pts if any(s <= ts < e for _, s, e in iv)}
    assert got == want


def test_missing_table_or_column_fails(spark, small_root):
    with tempfile.TemporaryDirectory() as tmp:
        for name in TRACE_TABLES:
            if name != "counter":
                os.symlink(os.path.join(small_root, f"{name}.parquet"),
                           os.path.join(tmp, f"{name}.parquet"))
        with pytest.raises(TraceTableError):
            load_traces(spark, tmp)
        spark.read.parquet(os.path.join(small_root, "counter.parquet")).drop("value") \
            .write.parquet(os.path.join(tmp, "counter.parquet"))
        with pytest.raises(TraceTableError):
            load_traces(spark, tmp)


PLAN_QUERIES = ["jank_overview", "janky_frames", "main_thread_blockers", "server_reply_work",
                "child_slices", "janky_frame_blockers", "cpu_frequency_during_jank",
                "binder_timeline", "fleet_jank_by_app", "worst_frames_fleet"]


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_plans_avoid_slow_operators(spark, small_root, name):
    plan = getattr(jobs, name)(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython"):
        assert bad not in plan, f"{name} uses {bad}"


def test_top_k_limits_before_the_shuffle(spark, small_root):
    plan = jobs.janky_frames(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_slices_of_a_long_track_are_spread_over_tasks(spark):
    from framewise.operators.joins import slices_with_thread

    slices = [("t", i * 5000, 7, i, 1, f"s{i}", 0) for i in range(400)]
    t = make_traces(spark, slice=slices * 2, process=[("t", 1, 10, "app")] * 2,
                    thread=[("t", 3, 11, 1, "main", 1)] * 2, thread_track=[("t", 7, 3)])
    # As with tables that are too large to broadcast.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "16",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        got = slices_with_thread(t).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    want = [("t", i * 5000, i, 1, f"s{i}", 0, 7, 3, 11, "main", 1, 1, 10, "app") for i in range(400)]
    assert_same_rows([tuple(r)[:-1] for r in got], want, "slices of one track")
    assert max(Counter(r.task for r in got).values()) < 200


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_formats_round_trip(spark, fmt):
    from framewise.sources.traces import export_traces

    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    t = load_traces(spark, root)
    with tempfile.TemporaryDirectory() as tmp:
        export_traces(t, tmp, fmt)
        back = load_traces(spark, tmp, fmt=fmt)
        for name in TRACE_TABLES:
            assert_same_rows(rows(back.table(name)), rows(t.table(name)), f"{fmt} {name}")


def exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")


def test_numbering_reads_its_input_once(spark, small):
    # Each query with a column that only its largest table has.
    for result, column in ((FR.app_janky_frames(small, "systemui"), "jank_type#"),
                           (SY.binder_timeline(small), "depth#"),
                           (SY.thread_states(small, 1601), "blocked_function#")):
        result.collect()
        final = result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        scans = [line for line in final.splitlines() if "FileScan" in line and column in line]
        assert len(scans) == 1, f"{column} is read {len(scans)} times"
