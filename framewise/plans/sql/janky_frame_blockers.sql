-- For each strictly janky frame, the main-thread slice of its app overlapping it most.
WITH f AS (SELECT DISTINCT * FROM actual_frame_timeline_slice),
pt AS (SELECT DISTINCT * FROM process_track), p AS (SELECT DISTINCT * FROM process),
s AS (SELECT DISTINCT * FROM slice), tt AS (SELECT DISTINCT * FROM thread_track), th AS (SELECT DISTINCT * FROM thread),
fr AS (
  SELECT f.trace_id, f.id, f.ts, f.dur, p.upid, p.name AS process FROM f
  JOIN pt ON pt.trace_id = f.trace_id AND pt.id = f.track_id JOIN p ON p.trace_id = pt.trace_id AND p.upid = pt.upid
  WHERE f.jank_type IS NOT NULL AND f.jank_type <> 'None' AND f.jank_type <> 'Buffer Stuffing' AND f.dur > 0),
cand AS (
  SELECT s.trace_id, s.id, s.ts, s.dur, s.name, th.upid FROM s
  JOIN tt ON tt.trace_id = s.trace_id AND tt.id = s.track_id JOIN th ON th.trace_id = tt.trace_id AND th.utid = tt.utid
  JOIN p ON p.trace_id = th.trace_id AND p.upid = th.upid
  WHERE th.is_main_thread = 1 AND s.depth <= 1 AND s.dur > 0 AND s.name IS NOT NULL),
pr AS (
  SELECT fr.trace_id, fr.id AS frame_id, fr.process, fr.dur, c.id AS blocker_id, c.name AS blocker,
         CASE WHEN c.id IS NOT NULL THEN least(fr.ts + fr.dur, c.ts + c.dur) - greatest(fr.ts, c.ts) END AS overlap_ns,
         row_number() OVER (PARTITION BY fr.trace_id, fr.id
                            ORDER BY least(fr.ts + fr.dur, c.ts + c.dur) - greatest(fr.ts, c.ts) DESC NULLS LAST, c.ts, c.id) AS k
  FROM fr LEFT JOIN cand c ON c.trace_id = fr.trace_id AND c.upid = fr.upid AND c.ts < fr.ts + fr.dur AND c.ts + c.dur > fr.ts)
SELECT trace_id, frame_id, process, dur // 1000000 AS dur_ms, blocker_id, blocker, overlap_ns,
  CASE WHEN blocker = 'binder transaction' THEN 'BINDER CALL — main thread blocked waiting on system_server'
     WHEN blocker = 'postAndWait' THEN 'RENDER WAIT — main thread blocked waiting for RenderThread (buffer full)'
     WHEN lower(blocker) LIKE 'dispatchinputevent%' THEN 'INPUT HANDLING — ' || blocker
     WHEN lower(blocker) LIKE 'inflation%' OR lower(blocker) LIKE 'inflate%' THEN 'LAYOUT INFLATE — ' || blocker
     WHEN lower(blocker) LIKE '%gc%' OR lower(blocker) LIKE '%concurrent%' THEN 'GARBAGE COLLECTION — ' || blocker
     WHEN lower(blocker) LIKE 'measure%' OR lower(blocker) LIKE 'layout%' THEN 'MEASURE/LAYOUT — ' || blocker
     WHEN lower(blocker) LIKE 'draw%' THEN 'DRAWING — ' || blocker
     WHEN lower(blocker) LIKE '%contentprovider%' OR lower(blocker) LIKE '%query%' THEN 'DATABASE/PROVIDER QUERY — ' || blocker
     WHEN lower(blocker) LIKE '%lock%' OR lower(blocker) LIKE '%contention%' THEN 'LOCK CONTENTION — ' || blocker
     WHEN lower(blocker) LIKE 'choreographer%' THEN 'CHOREOGRAPHER — ' || blocker
     WHEN lower(blocker) LIKE '%sharedpreferences%' THEN 'DISK I/O (SharedPrefs) — ' || blocker
     ELSE blocker END AS what_blocked
FROM pr WHERE k = 1
