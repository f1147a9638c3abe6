-- Lowest-upid process matching 'settings' per trace.
WITH p AS (SELECT DISTINCT * FROM process WHERE name ILIKE '%settings%'),
r AS (SELECT *, row_number() OVER (PARTITION BY trace_id ORDER BY upid) AS rn FROM p)
SELECT trace_id, upid, pid, name FROM r WHERE rn = 1
