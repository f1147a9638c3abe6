-- Time per scheduler state of each app main thread, with its share.
WITH th AS (SELECT DISTINCT * FROM thread WHERE is_main_thread = 1),
p AS (SELECT DISTINCT * FROM process),
ts AS (SELECT DISTINCT * FROM thread_state WHERE dur >= 0),
g AS (
  SELECT ts.trace_id, ts.utid, ts.state, p.name AS process, th.name AS thread, count(*) AS intervals,
         CAST(sum(ts.dur) AS BIGINT) AS total_ns
  FROM ts JOIN th ON th.trace_id = ts.trace_id AND th.utid = ts.utid
          JOIN p ON p.trace_id = th.trace_id AND p.upid = th.upid
  GROUP BY ALL)
SELECT trace_id, utid, state, process, thread,
       CASE state WHEN 'R' THEN 'Runnable (waiting for CPU)' WHEN 'R+' THEN 'Runnable (preempted by higher-prio)'
            WHEN 'S' THEN 'Sleeping (waiting for event/lock)' WHEN 'D' THEN 'Uninterruptible Sleep (disk I/O)'
            WHEN 'T' THEN 'Stopped' ELSE state END AS state_desc,
       intervals, total_ns,
       CASE WHEN sum(total_ns) OVER (PARTITION BY trace_id, utid) = 0 THEN NULL
            ELSE total_ns / sum(total_ns) OVER (PARTITION BY trace_id, utid) END AS share
FROM g
