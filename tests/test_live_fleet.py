"""Streams that resume in the same folders: raw dump files, fleet jank per window, running frame statistics."""

from __future__ import annotations
from pathlib import Path

from framewise import jobs
from tests.conftest import assert_same_rows
from tests.helpers import app, frame, make_traces, rows


def _drop(root: Path, path: str, total: int, janky: int | None) -> None:
    """A made-up dump file with cumulative counters, as a collector would write it."""
    file = root / "gfxdumps" / path
    file.parent.mkdir(parents=True, exist_ok=True)
    number = "" if janky is None else f" {janky} (1.00%)"
    file.write_text(f"Stats\nTotal frames rendered: {total}\nJanky frames:{number}\n")


def test_dump_files_arrive_once_and_revise_earlier_windows(spark, tmp_path):
    root, at = tmp_path / "in", str(tmp_path / "kept")

    def windows():
        got = jobs.live_fleet_jank(spark, str(root), files=True, at=at).collect()
        assert all(r.janky_pct == 100 * r.new_janky / r.new_frames for r in got)
        return sorted((r.package, r.window_start.strftime("%H:%M"), *r[2:6]) for r in got)

    _drop(root, "dev1/my app+x/20240401_095800.txt", 100, 10)
    _drop(root, "dev1/my app+x/20240401_100100.txt", 160, 30)
    _drop(root, "dev2/my app+x/20240401_100130.txt", 7, 7)
    _drop(root, "dev1/latest.txt", 1, 1)
    first = [("my app+x", "09:55", 1, 1, 100, 10), ("my app+x", "10:00", 2, 2, 67, 27)]
    assert windows() == first
    assert windows() == first  # nothing new
    # A late dump takes 40 frames over from its successor, which lies in another hour and window.
    _drop(root, "dev1/my app+x/20240401_095900.txt", 140, 12)
    _drop(root, "dev1/my app+x/20240401_110000.txt", 3, 1)      # after a reset
    _drop(root, "dev1/my app+x/20240401_110001.txt", 9, None)   # its janky count is missing
    assert windows() == [("my app+x", "09:55", 1, 2, 140, 12), ("my app+x", "10:00", 2, 2, 27, 25),
                         ("my app+x", "11:00", 1, 1, 3, 1)]
    assert [Path(r.path).name for r in spark.read.parquet(f"{at}/rejected").collect()] == ["latest.txt"]
    kept = str(tmp_path / "snapshots")
    for _ in range(2):
        got = jobs.read_snapshots(spark, str(root), files=True, at=kept)
        assert got.count() == 6 and {r.package for r in got.collect()} == {"my app+x"}


def test_frames_count_once_however_late(spark, tmp_path):
    trace, other = "a_20240301_120000", "b"
    proc, track = app(trace)
    tables = make_traces(spark, process=proc + [(other, 1, 1, None)], process_track=track + [(other, 10, 1)]).tables
    for name in set(tables) - {"actual_frame_timeline_slice"}:
        tables[name].coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    ms = 1_000_000
    batches = [[frame(trace, 1, 10 * ms, "None"), frame(other, 1, 3 * ms, "None")],
               [frame(trace, 1, 10 * ms, "None"), frame(trace, 2, 30 * ms, "Display HAL")]]  # one frame again
    for batch in batches:
        arrived = make_traces(spark, actual_frame_timeline_slice=batch).actual_frame_timeline_slice
        arrived.coalesce(1).write.mode("append").parquet(str(tmp_path / "actual_frame_timeline_slice.parquet"))
        got = jobs.running_frame_stats(spark, str(tmp_path), at=str(tmp_path / "kept"))
    assert_same_rows(rows(got), [(trace, "com.example.app", 2, 1, 50.0, 10, 30, 30, 30),
                                 (other, None, 1, 0, 0.0, 3, 3, 3, 3)])
    # No state is kept between batches.
    assert not list((tmp_path / "kept" / "out_checkpoint").glob("state/*"))
