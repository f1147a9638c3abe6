-- Strict-jank time per process name, top 15 per trace.
WITH f AS (SELECT DISTINCT * FROM actual_frame_timeline_slice),
pt AS (SELECT DISTINCT * FROM process_track),
p AS (SELECT DISTINCT * FROM process),
fp AS (
  SELECT f.trace_id, f.id, f.ts, f.dur, f.name, f.jank_type, f.jank_tag, f.present_type,
         f.on_time_finish, p.upid, p.pid, p.name AS process
  FROM f JOIN pt ON pt.trace_id = f.trace_id AND pt.id = f.track_id
         JOIN p ON p.trace_id = pt.trace_id AND p.upid = pt.upid),
g AS (
  SELECT trace_id, process, count(*) AS janky_frames,
         CAST(sum(dur) AS BIGINT) // 1000000 AS total_jank_ms, max(dur) // 1000000 AS worst_frame_ms
  FROM fp WHERE jank_type IS NOT NULL AND jank_type <> 'None' AND jank_type <> 'Buffer Stuffing' GROUP BY trace_id, process),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY trace_id ORDER BY total_jank_ms DESC, process ASC NULLS LAST) AS INTEGER) AS rank FROM g)
SELECT * FROM r WHERE rank <= 15
