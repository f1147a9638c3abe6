-- The 100 longest strictly janky frames over all traces.
WITH f AS (SELECT DISTINCT * FROM actual_frame_timeline_slice),
pt AS (SELECT DISTINCT * FROM process_track),
p AS (SELECT DISTINCT * FROM process),
fp AS (
  SELECT f.trace_id, f.id, f.ts, f.dur, f.name, f.jank_type, f.jank_tag, f.present_type,
         f.on_time_finish, p.upid, p.pid, p.name AS process
  FROM f JOIN pt ON pt.trace_id = f.trace_id AND pt.id = f.track_id
         JOIN p ON p.trace_id = pt.trace_id AND p.upid = pt.upid),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY dur DESC, trace_id, id) AS INTEGER) AS rank FROM fp WHERE jank_type IS NOT NULL AND jank_type <> 'None' AND jank_type <> 'Buffer Stuffing')
SELECT rank, trace_id, id, name AS frame_id, process, jank_type, dur // 1000000 AS dur_ms FROM r WHERE rank <= 100
