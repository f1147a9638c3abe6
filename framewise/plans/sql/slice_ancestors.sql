-- Parent and depth-0 root of every slice.
WITH RECURSIVE s AS (SELECT DISTINCT * FROM slice),
par AS (
  SELECT c.trace_id, c.id, c.depth,
         (SELECT p.id FROM s p WHERE p.trace_id = c.trace_id AND p.track_id = c.track_id AND p.depth = c.depth - 1
            AND p.ts <= c.ts AND (p.dur = -1 OR c.ts < p.ts + p.dur) ORDER BY p.ts DESC, p.id LIMIT 1) AS parent_id
  FROM s c WHERE c.depth > 0
  UNION ALL SELECT trace_id, id, depth, NULL FROM s WHERE depth = 0),
walk(trace_id, id, cur) AS (
  SELECT trace_id, id, id FROM par
  UNION ALL
  SELECT w.trace_id, w.id, pr.parent_id FROM walk w JOIN par pr ON pr.trace_id = w.trace_id AND pr.id = w.cur
  WHERE pr.depth > 0 AND pr.parent_id IS NOT NULL),
roots AS (
  SELECT w.trace_id, w.id, r.id AS root_id, r.name AS root_name FROM walk w
  JOIN s r ON r.trace_id = w.trace_id AND r.id = w.cur AND r.depth = 0)
SELECT par.trace_id, par.id, par.depth, par.parent_id, roots.root_id, roots.root_name
FROM par LEFT JOIN roots ON roots.trace_id = par.trace_id AND roots.id = par.id
