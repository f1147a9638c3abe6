-- Main-thread stalls over 5 ms, classified, top 30 per trace.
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
      FROM st WHERE is_main_thread = 1 AND dur > 5000000 AND depth <= 1 AND name NOT IN ('VSYNC-app', 'VSYNC-sf', 'activityStart', 'activityResume', 'Looper.dispatch: Handler (android.app.ActivityThread$H) {'))
SELECT trace_id, rank, id, process AS app, (dur // 1000000) || 'ms' AS duration, dur // 1000000 AS duration_value,
       CASE WHEN name = 'binder transaction' THEN 'BINDER CALL — main thread blocked waiting on system_server'
     WHEN name = 'postAndWait' THEN 'RENDER WAIT — main thread blocked waiting for RenderThread (buffer full)'
     WHEN lower(name) LIKE 'dispatchinputevent%' THEN 'INPUT HANDLING — ' || name
     WHEN lower(name) LIKE 'inflation%' OR lower(name) LIKE 'inflate%' THEN 'LAYOUT INFLATE — ' || name
     WHEN lower(name) LIKE '%gc%' OR lower(name) LIKE '%concurrent%' THEN 'GARBAGE COLLECTION — ' || name
     WHEN lower(name) LIKE 'measure%' OR lower(name) LIKE 'layout%' THEN 'MEASURE/LAYOUT — ' || name
     WHEN lower(name) LIKE 'draw%' THEN 'DRAWING — ' || name
     WHEN lower(name) LIKE '%contentprovider%' OR lower(name) LIKE '%query%' THEN 'DATABASE/PROVIDER QUERY — ' || name
     WHEN lower(name) LIKE '%lock%' OR lower(name) LIKE '%contention%' THEN 'LOCK CONTENTION — ' || name
     WHEN lower(name) LIKE 'choreographer%' THEN 'CHOREOGRAPHER — ' || name
     WHEN lower(name) LIKE '%sharedpreferences%' THEN 'DISK I/O (SharedPrefs) — ' || name
     ELSE name END AS what_blocked
FROM r WHERE rank <= 30
