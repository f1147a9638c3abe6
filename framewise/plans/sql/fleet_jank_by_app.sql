-- Frames and strict jank per app name over all traces.
WITH f AS (SELECT DISTINCT * FROM actual_frame_timeline_slice),
pt AS (SELECT DISTINCT * FROM process_track),
p AS (SELECT DISTINCT * FROM process),
fp AS (
  SELECT f.trace_id, f.id, f.ts, f.dur, f.name, f.jank_type, f.jank_tag, f.present_type,
         f.on_time_finish, p.upid, p.pid, p.name AS process
  FROM f JOIN pt ON pt.trace_id = f.trace_id AND pt.id = f.track_id
         JOIN p ON p.trace_id = pt.trace_id AND p.upid = pt.upid)
SELECT process, count(DISTINCT trace_id) AS traces, count(*) AS total_frames,
       count(*) FILTER (WHERE jank_type IS NOT NULL AND jank_type <> 'None' AND jank_type <> 'Buffer Stuffing') AS janky_frames,
       100.0 * count(*) FILTER (WHERE jank_type IS NOT NULL AND jank_type <> 'None' AND jank_type <> 'Buffer Stuffing') / count(*) AS janky_pct,
       CAST(coalesce(sum(dur) FILTER (WHERE jank_type IS NOT NULL AND jank_type <> 'None' AND jank_type <> 'Buffer Stuffing'), 0) AS BIGINT) // 1000000 AS total_jank_ms,
       max(dur) FILTER (WHERE jank_type IS NOT NULL AND jank_type <> 'None' AND jank_type <> 'Buffer Stuffing') // 1000000 AS worst_frame_ms
FROM fp GROUP BY process
