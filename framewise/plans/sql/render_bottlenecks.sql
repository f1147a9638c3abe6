-- Longest render-thread waits with an explanation, top 15 per trace.
WITH s AS (SELECT DISTINCT * FROM slice),
tt AS (SELECT DISTINCT * FROM thread_track),
th AS (SELECT DISTINCT * FROM thread),
p AS (SELECT DISTINCT * FROM process),
st AS (
  SELECT s.trace_id, s.id, s.ts, s.dur, s.name, s.depth, s.track_id, th.utid, th.tid,
         th.name AS thread, th.is_main_thread, p.upid, p.pid, p.name AS process
  FROM s JOIN tt ON tt.trace_id = s.trace_id AND tt.id = s.track_id
         JOIN th ON th.trace_id = tt.trace_id AND th.utid = tt.utid
         JOIN p ON p.trace_id = th.trace_id AND p.upid = th.upid),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY trace_id ORDER BY dur DESC, id) AS INTEGER) AS rank
      FROM st WHERE lower(thread) LIKE 'renderthread%' AND dur > 2000000
        AND (lower(name) LIKE '%dequeue%' OR lower(name) LIKE '%waitfor%' OR lower(name) LIKE '%queuebuffer%'
          OR lower(name) LIKE '%gpu%' OR lower(name) LIKE '%flush%' OR lower(name) LIKE '%vulkan%'))
SELECT trace_id, rank, id, process AS app, regexp_replace(regexp_replace(printf('%.6f', dur / 1000000.0), '0+$', ''), '\.$', '.0') || 'ms' AS duration, dur / 1e6 AS duration_value, name AS operation,
       CASE WHEN lower(name) LIKE '%dequeue%' OR lower(name) LIKE '%waitforbuffer%' THEN 'BUFFER FULL — all buffer slots queued, waiting for SF to consume'
            WHEN lower(name) LIKE '%gpu%' THEN 'GPU BEHIND — GPU hasn''t finished previous frame'
            WHEN lower(name) LIKE '%flush%' THEN 'GPU COMMAND FLUSH — sending draw commands to GPU'
            WHEN lower(name) LIKE '%vulkan%' THEN 'VULKAN SUBMIT — submitting work to GPU'
            WHEN lower(name) LIKE '%queuebuffer%' THEN 'QUEUE BUFFER — handing buffer to SurfaceFlinger'
            ELSE '' END AS explanation
FROM r WHERE rank <= 15
