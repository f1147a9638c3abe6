"""The fleet store over many deliveries: compaction, and a report that any order of deliveries leaves the same."""

from __future__ import annotations

from pathlib import Path

import pytest
from framewise.sources import fleet_report as R
from framewise.sources.traces import load_traces
from tests.conftest import assert_same_rows
from tests.helpers import app, frame, make_traces, rows

ONE, TWO, OLD = "a_20240301_235959", "b_20240302_000000", "no-stamp"


def _delivery(spark, *traces, dur=5_000_000):
    parts = [app(t) for t in traces]
    return make_traces(spark, process=[r for p, _ in parts for r in p], process_track=[r for _, k in parts for r in k],
                       actual_frame_timeline_slice=[frame(t, i, dur * i, "App Deadline Missed") for t in traces
                                                    for i in (1, 2)])


def test_a_stopped_refresh_leaves_the_last_report(spark, tmp_path, monkeypatch):
    store = str(tmp_path)
    assert R.read_fleet_report(spark, store).count() == 0
    first = rows(R.refresh_fleet_report(_delivery(spark, ONE, OLD), store))
    assert sorted((str(r[0]), *r[2:]) for r in first) == [
        ("2024-03-01", 1, 2, 2, 100.0, 15, 10), ("None", 1, 2, 2, 100.0, 15, 10)]
    with monkeypatch.context() as m:
        def stop(*_):
            raise RuntimeError("stopped")

        m.setattr(R, "publish", stop)
        with pytest.raises(RuntimeError):
            R.refresh_fleet_report(_delivery(spark, TWO), store)
    assert_same_rows(rows(R.read_fleet_report(spark, store)), first)
    R.save_fleet_report(spark, store)
    assert R.read_fleet_report(spark, store).count() == 3
