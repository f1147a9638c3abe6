-- Main-thread operations by their share of each app's janky and smooth frames.
WITH fr AS (
  SELECT DISTINCT f.trace_id, p.upid, f.id, p.name AS process, f.jank_type <> 'None' AS janky, f.ts, f.dur
  FROM actual_frame_timeline_slice f JOIN process_track pt ON pt.trace_id = f.trace_id AND pt.id = f.track_id
  JOIN process p ON p.trace_id = pt.trace_id AND p.upid = pt.upid
  WHERE f.jank_type <> 'Buffer Stuffing' AND f.dur > 0),
work AS (
  SELECT DISTINCT s.trace_id, th.upid, regexp_replace(replace(s.name, chr(10), ' '), '[0-9]+', '#', 'g') AS operation,
    s.ts, s.dur
  FROM slice s JOIN thread_track tt ON tt.trace_id = s.trace_id AND tt.id = s.track_id
  JOIN thread th ON th.trace_id = tt.trace_id AND th.utid = tt.utid
  JOIN process p ON p.trace_id = th.trace_id AND p.upid = th.upid
  WHERE th.is_main_thread = 1 AND s.dur > 0 AND s.name IS NOT NULL),
part AS (
  SELECT fr.trace_id, fr.id, fr.process, fr.janky, w.operation,
    greatest(fr.ts, w.ts) AS a, least(fr.ts + fr.dur, w.ts + w.dur) AS b
  FROM fr JOIN work w ON w.trace_id = fr.trace_id AND w.upid = fr.upid
   AND w.ts < fr.ts + fr.dur AND w.ts + w.dur > fr.ts),
apart AS (
  SELECT *, greatest(a, max(b) OVER (PARTITION BY trace_id, id, operation ORDER BY a, b
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS free FROM part),
per_frame AS (
  SELECT trace_id, id, process, janky, operation, sum(greatest(b - free, 0)) AS ns FROM apart GROUP BY ALL),
op AS (
  SELECT process, operation, count(*) FILTER (WHERE janky) AS janky_frames,
    count(*) FILTER (WHERE NOT janky) AS smooth_frames,
    coalesce(sum(ns) FILTER (WHERE janky), 0) AS jn, coalesce(sum(ns) FILTER (WHERE NOT janky), 0) AS sn
  FROM per_frame GROUP BY process, operation),
total AS (
  SELECT process, sum(dur) FILTER (WHERE janky) AS jt, sum(dur) FILTER (WHERE NOT janky) AS st FROM fr GROUP BY process)
SELECT op.process, operation, janky_frames, smooth_frames, jn::DOUBLE / jt AS janky_share,
  sn::DOUBLE / st AS smooth_share, jn::DOUBLE / jt - sn::DOUBLE / st AS excess
FROM op JOIN total ON total.process IS NOT DISTINCT FROM op.process
