-- Slices over 0.5 ms of threads with tid 1601 in the window, in time order.
WITH s AS (SELECT DISTINCT * FROM slice), tt AS (SELECT DISTINCT * FROM thread_track), th AS (SELECT DISTINCT * FROM thread)
SELECT s.trace_id, CAST(row_number() OVER (PARTITION BY s.trace_id ORDER BY s.ts, s.id) AS INTEGER) AS rank,
       s.id, s.ts, s.dur / 1e6 AS dur_ms, s.name, s.depth
FROM s JOIN tt ON tt.trace_id = s.trace_id AND tt.id = s.track_id
       JOIN th ON th.trace_id = tt.trace_id AND th.utid = tt.utid
WHERE th.tid = 1601 AND s.ts BETWEEN 0 AND 1000000000000000 AND s.dur > 500000
