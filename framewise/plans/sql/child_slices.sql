-- Every slice with its direct children starting strictly inside it, over 50 us.
WITH s AS (SELECT DISTINCT * FROM slice)
SELECT par.trace_id, par.id AS parent_id, ch.id AS child_id, ch.name AS child_name, ch.ts AS child_ts, ch.dur AS child_dur
FROM s par LEFT JOIN s ch
  ON ch.trace_id = par.trace_id AND ch.track_id = par.track_id AND ch.depth = par.depth + 1
 AND ch.ts > par.ts AND ch.ts < par.ts + par.dur AND ch.dur > 50000
