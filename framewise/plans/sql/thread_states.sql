-- States of the lowest-utid thread with tid 1601, described.
WITH th AS (SELECT trace_id, min(utid) AS utid FROM thread WHERE tid = 1601 GROUP BY trace_id),
ts AS (SELECT DISTINCT * FROM thread_state)
SELECT ts.trace_id, CAST(row_number() OVER (PARTITION BY ts.trace_id ORDER BY ts.ts, ts.id) AS INTEGER) AS rank,
       ts.id, ts.ts, ts.dur / 1e3 AS dur_us,
       CASE ts.state WHEN 'R' THEN 'Runnable (waiting for CPU)' WHEN 'R+' THEN 'Runnable (preempted by higher-prio)'
            WHEN 'S' THEN 'Sleeping (waiting for event/lock)' WHEN 'D' THEN 'Uninterruptible Sleep (disk I/O)'
            WHEN 'T' THEN 'Stopped' ELSE ts.state END AS state_desc,
       ts.blocked_function, ts.io_wait
FROM ts JOIN th ON th.trace_id = ts.trace_id AND th.utid = ts.utid
WHERE ts.ts BETWEEN 0 AND 1000000000000000
