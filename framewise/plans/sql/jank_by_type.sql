-- Janky frames (any jank) per trace and type, no process join.
WITH f AS (SELECT DISTINCT * FROM actual_frame_timeline_slice WHERE jank_type IS NOT NULL AND jank_type <> 'None'),
g AS (
  SELECT trace_id, jank_type, count(*) AS count, CAST(sum(dur) AS BIGINT) // 1000000 AS total_ms,
         avg(dur) / 1e6 AS avg_ms, max(dur) // 1000000 AS max_ms
  FROM f GROUP BY trace_id, jank_type)
SELECT *, CAST(row_number() OVER (PARTITION BY trace_id ORDER BY total_ms DESC, jank_type) AS INTEGER) AS rank
FROM g
