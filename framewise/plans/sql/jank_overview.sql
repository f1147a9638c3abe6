-- Strict jank per app: count, worst, mean and total labels, top 10 by raw total.
WITH f AS (SELECT DISTINCT * FROM actual_frame_timeline_slice),
pt AS (SELECT DISTINCT * FROM process_track),
p AS (SELECT DISTINCT * FROM process),
fp AS (
  SELECT f.trace_id, f.id, f.ts, f.dur, f.name, f.jank_type, f.jank_tag, f.present_type,
         f.on_time_finish, p.upid, p.pid, p.name AS process
  FROM f JOIN pt ON pt.trace_id = f.trace_id AND pt.id = f.track_id
         JOIN p ON p.trace_id = pt.trace_id AND p.upid = pt.upid),
g AS (
  SELECT trace_id, process AS app, count(*) AS janky_frames, max(dur) // 1000000 AS worst_frame_value,
         CAST(trunc(avg(dur) / 1e6) AS BIGINT) AS avg_janky_frame_value,
         CAST(sum(dur) AS BIGINT) // 1000000 AS total_jank_time_value, sum(dur) AS raw_total
  FROM fp WHERE jank_type IS NOT NULL AND jank_type <> 'None' AND jank_type <> 'Buffer Stuffing' GROUP BY trace_id, process),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY trace_id ORDER BY raw_total DESC, app ASC NULLS LAST) AS INTEGER) AS rank FROM g)
SELECT trace_id, app, janky_frames, worst_frame_value || 'ms' AS worst_frame,
       avg_janky_frame_value || 'ms' AS avg_janky_frame, total_jank_time_value || 'ms' AS total_jank_time,
       worst_frame_value, avg_janky_frame_value, total_jank_time_value, rank
FROM r WHERE rank <= 10
