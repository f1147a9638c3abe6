-- Every any-jank frame of apps matching 'settings', longest first.
WITH f AS (SELECT DISTINCT * FROM actual_frame_timeline_slice),
pt AS (SELECT DISTINCT * FROM process_track),
p AS (SELECT DISTINCT * FROM process),
fp AS (
  SELECT f.trace_id, f.id, f.ts, f.dur, f.name, f.jank_type, f.jank_tag, f.present_type,
         f.on_time_finish, p.upid, p.pid, p.name AS process
  FROM f JOIN pt ON pt.trace_id = f.trace_id AND pt.id = f.track_id
         JOIN p ON p.trace_id = pt.trace_id AND p.upid = pt.upid)
SELECT trace_id, CAST(row_number() OVER (PARTITION BY trace_id ORDER BY dur DESC, id) AS INTEGER) AS rank,
       id, name AS frame_id, dur // 1000000 AS dur_ms, jank_type, jank_tag, present_type
FROM fp WHERE jank_type IS NOT NULL AND jank_type <> 'None' AND process ILIKE '%settings%'
