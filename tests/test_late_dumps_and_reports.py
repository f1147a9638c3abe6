"""Late dumps, sessions outside UTC and report text, against values worked out by hand."""

from __future__ import annotations

import pytest
from framewise.plans import reports


def test_report_has_one_line_per_row_and_notes_below_their_heading(spark, tmp_path):
    table = spark.createDataFrame([("t1", 1, "two\nlines"), ("t1", 2, None)], "trace_id string, rank int, name string")

    class Traces:
        pass

    traces = Traces()
    traces.spark = spark
    saved = reports.save_report(traces, [(1, "names", "Names", table)], str(tmp_path), {"names": ["first", "second"]})
    assert [r.line for r in saved.orderBy("rank").collect()] == ["two lines", "NULL"]
    text = [r.value for r in spark.read.text(str(tmp_path / "report")).collect()]
    assert text == ["== 1. Names (names) ==", "   first", "   second", "t1 #1 two lines", "t1 #2 NULL"]
