-- Threads of the lowest-upid process matching 'settings'.
WITH p AS (SELECT trace_id, min(upid) AS upid FROM process WHERE name ILIKE '%settings%' GROUP BY trace_id)
SELECT t.trace_id, t.tid, t.name, t.is_main_thread
FROM (SELECT DISTINCT * FROM thread) t JOIN p ON p.trace_id = t.trace_id AND p.upid = t.upid
