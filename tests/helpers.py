"""Build small trace sets from rows written in the tests."""

from __future__ import annotations

from framewise.model import OPTIONAL_SCHEMAS, TRACE_SCHEMAS, TraceSet


def make_traces(spark, **tables) -> TraceSet:
    """A TraceSet whose tables hold the given rows (tuples in schema order,
    trace_id first); unnamed tables are empty."""
    out = {}
    for name, schema in (TRACE_SCHEMAS | OPTIONAL_SCHEMAS).items():
        rows = tables.get(name, [])
        out[name] = spark.createDataFrame(rows, schema)
    return TraceSet(out)


def frame(trace, id_, dur, jank_type, track=10, upid=1, ts=None, name=None):
    """An actual frame row: (trace_id, id, ts, track_id, upid, dur, name,
    jank_type, jank_tag, present_type, on_time_finish)."""
    return (trace, id_, ts if ts is not None else id_ * 100_000_000, track, upid, dur,
            name or str(id_), jank_type, "Self Jank", "Late Present", 0)


def app(trace="t_20240301_120000", upid=1, pid=1000, name="com.example.app", track=10):
    """process and process_track rows for one app."""
    return [(trace, upid, pid, name)], [(trace, track, upid)]


def thread_rows(trace, utid, tid, upid, name, main, track):
    """thread and thread_track rows for one thread."""
    return [(trace, utid, tid, upid, name, main)], [(trace, track, utid)]


def rows(df):
    return [tuple(r) for r in df.collect()]
