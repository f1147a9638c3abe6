-- Scheduler state codes in words.
SELECT trace_id, id, state,
  CASE state WHEN 'R' THEN 'Runnable (waiting for CPU)' WHEN 'R+' THEN 'Runnable (preempted by higher-prio)'
       WHEN 'S' THEN 'Sleeping (waiting for event/lock)' WHEN 'D' THEN 'Uninterruptible Sleep (disk I/O)'
       WHEN 'T' THEN 'Stopped' ELSE state END AS state_desc
FROM (SELECT DISTINCT * FROM thread_state)
