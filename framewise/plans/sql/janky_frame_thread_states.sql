-- Main-thread time per scheduler-state group during each strictly janky frame.
WITH f AS (SELECT DISTINCT * FROM actual_frame_timeline_slice),
pt AS (SELECT DISTINCT * FROM process_track), p AS (SELECT DISTINCT * FROM process),
th AS (SELECT DISTINCT * FROM thread WHERE is_main_thread = 1),
ts AS (SELECT DISTINCT * FROM thread_state WHERE dur > 0),
fr AS (
  SELECT f.trace_id, f.id, f.ts, f.dur, p.upid, p.name AS process FROM f
  JOIN pt ON pt.trace_id = f.trace_id AND pt.id = f.track_id JOIN p ON p.trace_id = pt.trace_id AND p.upid = pt.upid
  WHERE f.jank_type IS NOT NULL AND f.jank_type <> 'None' AND f.jank_type <> 'Buffer Stuffing' AND f.dur > 0),
st AS (SELECT ts.*, th.upid FROM ts JOIN th ON th.trace_id = ts.trace_id AND th.utid = ts.utid),
ov AS (
  SELECT fr.trace_id, fr.id AS frame_id, fr.process, fr.dur, st.state,
         least(fr.ts + fr.dur, st.ts + st.dur) - greatest(fr.ts, st.ts) AS o
  FROM fr LEFT JOIN st ON st.trace_id = fr.trace_id AND st.upid = fr.upid
   AND st.ts < fr.ts + fr.dur AND st.ts + st.dur > fr.ts)
SELECT trace_id, frame_id, process, dur // 1000000 AS dur_ms,
  CAST(coalesce(sum(o) FILTER (WHERE state = 'Running'), 0) AS BIGINT) AS running_ns,
  CAST(coalesce(sum(o) FILTER (WHERE state IN ('R', 'R+')), 0) AS BIGINT) AS runnable_ns,
  CAST(coalesce(sum(o) FILTER (WHERE state = 'S'), 0) AS BIGINT) AS sleeping_ns,
  CAST(coalesce(sum(o) FILTER (WHERE state IN ('D', 'DK')), 0) AS BIGINT) AS uninterruptible_ns,
  CAST(coalesce(sum(o) FILTER (WHERE state IS NOT NULL AND state NOT IN ('Running', 'R', 'R+', 'S', 'D', 'DK')), 0) AS BIGINT) AS other_ns
FROM ov GROUP BY trace_id, frame_id, process, dur
