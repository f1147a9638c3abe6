-- Call paths of app main threads with their calls, total time and own time.
WITH RECURSIVE s AS (
  SELECT DISTINCT s.trace_id, s.id, s.track_id, s.depth, s.ts, s.dur, p.name AS process,
    regexp_replace(replace(coalesce(s.name, '(no name)'), chr(10), ' '), '[0-9]+', '#', 'g') AS name
  FROM slice s JOIN thread_track tt ON tt.trace_id = s.trace_id AND tt.id = s.track_id
  JOIN thread th ON th.trace_id = tt.trace_id AND th.utid = tt.utid AND th.is_main_thread = 1
  JOIN process p ON p.trace_id = th.trace_id AND p.upid = th.upid),
par AS (
  SELECT c.*, (SELECT p.id FROM s p WHERE p.trace_id = c.trace_id AND p.track_id = c.track_id AND p.depth = c.depth - 1
                 AND p.ts <= c.ts AND (p.dur = -1 OR c.ts < p.ts + p.dur) ORDER BY p.ts DESC, p.id LIMIT 1) AS parent_id
  FROM s c),
walk AS (
  SELECT trace_id, id, name AS path FROM par WHERE parent_id IS NULL
  UNION ALL
  SELECT c.trace_id, c.id, w.path || ';' || c.name FROM walk w JOIN par c ON c.trace_id = w.trace_id AND c.parent_id = w.id),
part AS (
  SELECT p.trace_id, p.id, c.ts AS a, least(c.ts + c.dur, p.ts + p.dur) AS b
  FROM par c JOIN par p ON p.trace_id = c.trace_id AND p.id = c.parent_id WHERE c.dur > 0 AND p.dur > 0),
apart AS (
  SELECT *, greatest(a, max(b) OVER (PARTITION BY trace_id, id ORDER BY a, b
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS free FROM part),
covered AS (SELECT trace_id, id, sum(greatest(b - free, 0)) AS ns FROM apart GROUP BY trace_id, id)
SELECT process, path, count(*) AS calls, CAST(sum(dur) AS BIGINT) AS total_ns,
  CAST(sum(dur - coalesce(ns, 0)) AS BIGINT) AS self_ns
FROM par JOIN walk USING (trace_id, id) LEFT JOIN covered USING (trace_id, id)
WHERE dur >= 0 GROUP BY process, path
