-- Main-thread blocker time per app and category over all traces.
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
c AS (SELECT *, CASE WHEN name = 'binder transaction' THEN 'BINDER CALL' WHEN name = 'postAndWait' THEN 'RENDER WAIT'
     WHEN lower(name) LIKE 'dispatchinputevent%' THEN 'INPUT HANDLING'
     WHEN lower(name) LIKE 'inflation%' OR lower(name) LIKE 'inflate%' THEN 'LAYOUT INFLATE'
     WHEN lower(name) LIKE '%gc%' OR lower(name) LIKE '%concurrent%' THEN 'GARBAGE COLLECTION'
     WHEN lower(name) LIKE 'measure%' OR lower(name) LIKE 'layout%' THEN 'MEASURE/LAYOUT'
     WHEN lower(name) LIKE 'draw%' THEN 'DRAWING'
     WHEN lower(name) LIKE '%contentprovider%' OR lower(name) LIKE '%query%' THEN 'DATABASE/PROVIDER QUERY'
     WHEN lower(name) LIKE '%lock%' OR lower(name) LIKE '%contention%' THEN 'LOCK CONTENTION'
     WHEN lower(name) LIKE 'choreographer%' THEN 'CHOREOGRAPHER'
     WHEN lower(name) LIKE '%sharedpreferences%' THEN 'DISK I/O (SharedPrefs)' ELSE 'OTHER' END AS category
     FROM st WHERE is_main_thread = 1 AND dur > 5000000 AND depth <= 1 AND name NOT IN ('VSYNC-app', 'VSYNC-sf', 'activityStart', 'activityResume', 'Looper.dispatch: Handler (android.app.ActivityThread$H) {'))
SELECT process AS app, category, count(*) AS slices, count(DISTINCT trace_id) AS traces,
       CAST(sum(dur) AS BIGINT) // 1000000 AS total_ms
FROM c GROUP BY process, category
