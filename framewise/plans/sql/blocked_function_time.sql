-- Uninterruptible sleep of main threads per app and blocking function.
WITH th AS (SELECT DISTINCT * FROM thread WHERE is_main_thread = 1),
p AS (SELECT DISTINCT * FROM process),
ts AS (SELECT DISTINCT * FROM thread_state WHERE state IN ('D', 'DK') AND dur >= 0)
SELECT p.name AS process, ts.blocked_function, count(*) AS intervals, count(DISTINCT ts.trace_id) AS traces,
       CAST(sum(ts.dur) AS BIGINT) AS total_ns,
       CAST(coalesce(sum(ts.dur) FILTER (WHERE ts.io_wait = 1), 0) AS BIGINT) AS io_wait_ns,
       CAST(coalesce(sum(ts.dur) FILTER (WHERE ts.io_wait IS NULL), 0) AS BIGINT) AS unknown_io_ns
FROM ts JOIN th ON th.trace_id = ts.trace_id AND th.utid = ts.utid
        JOIN p ON p.trace_id = th.trace_id AND p.upid = th.upid
GROUP BY p.name, ts.blocked_function
