-- Any-jank frames of known processes per type, with mean and worst labels.
WITH f AS (SELECT DISTINCT * FROM actual_frame_timeline_slice),
pt AS (SELECT DISTINCT * FROM process_track),
p AS (SELECT DISTINCT * FROM process),
fp AS (
  SELECT f.trace_id, f.id, f.ts, f.dur, f.name, f.jank_type, f.jank_tag, f.present_type,
         f.on_time_finish, p.upid, p.pid, p.name AS process
  FROM f JOIN pt ON pt.trace_id = f.trace_id AND pt.id = f.track_id
         JOIN p ON p.trace_id = pt.trace_id AND p.upid = pt.upid),
g AS (
  SELECT trace_id, jank_type AS cause, count(*) AS occurrences,
         CAST(trunc(avg(dur) / 1e6) AS BIGINT) AS avg_duration_value, max(dur) // 1000000 AS worst_duration_value
  FROM fp WHERE jank_type IS NOT NULL AND jank_type <> 'None' GROUP BY trace_id, jank_type)
SELECT trace_id, cause, occurrences, avg_duration_value || 'ms' AS avg_duration,
       worst_duration_value || 'ms' AS worst_duration, avg_duration_value, worst_duration_value,
       CAST(row_number() OVER (PARTITION BY trace_id ORDER BY occurrences DESC, cause) AS INTEGER) AS rank
FROM g
