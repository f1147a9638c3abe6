"""A user's own SQL over the trace tables, with values worked out by hand."""

from __future__ import annotations

from framewise.sources.sql import trace_sql
from tests.helpers import app, frame, make_traces, rows

T = "t_20240301_120000"


def test_parameters_are_values_and_repeated_rows_count_once(spark):
    proc, track = app(T, name="it's :name")
    frames = [frame(T, 1, 5, "None"), frame(T, 1, 5, "None"), frame(T, 2, 50, "None"), frame("other", 3, 70, "None")]
    t = make_traces(spark, process=proc, process_track=track, actual_frame_timeline_slice=frames)
    sql = ("SELECT p.name, count(*) AS n, sum(f.dur) AS ns FROM actual_frame_timeline_slice f JOIN process p "
           "ON p.trace_id = f.trace_id AND p.upid = f.upid WHERE f.dur > :least AND p.name = :name GROUP BY p.name")
    assert rows(trace_sql(t, sql, {"least": 4, "name": "it's :name"})) == [("it's :name", 2, 55)]
    assert rows(trace_sql(t, sql, {"least": 4, "name": "x' OR '1' = '1"})) == []
    assert rows(trace_sql(t, "SELECT count(*) FROM process")) == [(1,)]
