-- Expected vs actual frames of apps matching 'settings', first 100 by expected start.
WITH e AS (SELECT DISTINCT * FROM expected_frame_timeline_slice),
f AS (SELECT DISTINCT * FROM actual_frame_timeline_slice),
pt AS (SELECT DISTINCT * FROM process_track),
p AS (SELECT DISTINCT * FROM process),
fp AS (
  SELECT f.trace_id, f.id, f.ts, f.dur, f.name, f.jank_type, f.jank_tag, f.present_type,
         f.on_time_finish, p.upid, p.pid, p.name AS process
  FROM f JOIN pt ON pt.trace_id = f.trace_id AND pt.id = f.track_id
         JOIN p ON p.trace_id = pt.trace_id AND p.upid = pt.upid),
pairs AS (
  SELECT e.trace_id, e.id AS expected_id, f.id AS actual_id, e.name AS frame_id, e.ts AS expected_start,
         e.dur / 1e6 AS expected_ms, f.dur / 1e6 AS actual_ms, f.jank_type, f.on_time_finish
  FROM e JOIN f ON f.trace_id = e.trace_id AND f.name = e.name AND f.upid = e.upid
         JOIN pt ON pt.trace_id = f.trace_id AND pt.id = f.track_id
         JOIN p ON p.trace_id = pt.trace_id AND p.upid = pt.upid
  WHERE p.name ILIKE '%settings%'),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY trace_id ORDER BY expected_start, expected_id, actual_id) AS INTEGER) AS rank FROM pairs)
SELECT trace_id, rank, expected_id, actual_id, frame_id, expected_start, expected_ms, actual_ms, jank_type, on_time_finish
FROM r WHERE rank <= 100
