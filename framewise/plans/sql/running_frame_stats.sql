-- Frame totals, strict jank share and whole-ms percentiles per trace and process.
WITH f AS (SELECT DISTINCT * FROM actual_frame_timeline_slice),
pt AS (SELECT DISTINCT * FROM process_track), p AS (SELECT DISTINCT * FROM process),
fp AS (
  SELECT f.trace_id, p.name AS process, f.dur // 1000000 AS ms,
         (f.jank_type IS NOT NULL AND f.jank_type <> 'None' AND f.jank_type <> 'Buffer Stuffing') AS strict
  FROM f JOIN pt ON pt.trace_id = f.trace_id AND pt.id = f.track_id JOIN p ON p.trace_id = pt.trace_id AND p.upid = pt.upid),
g AS (SELECT trace_id, process, count(*) AS n, count(*) FILTER (WHERE strict) AS j FROM fp GROUP BY ALL),
h AS (SELECT trace_id, process, ms, count(*) AS c FROM fp GROUP BY ALL),
cum AS (SELECT h.*, g.n, sum(c) OVER (PARTITION BY h.trace_id, h.process ORDER BY ms) AS below
        FROM h JOIN g ON g.trace_id IS NOT DISTINCT FROM h.trace_id AND g.process IS NOT DISTINCT FROM h.process)
SELECT g.trace_id, g.process, g.n AS total_frames, g.j AS janky_frames, 100.0 * g.j / g.n AS janky_pct,
  (SELECT min(ms) FROM cum WHERE cum.trace_id = g.trace_id AND cum.process IS NOT DISTINCT FROM g.process AND cum.below * 100 >= 50 * g.n) AS p50_ms,
  (SELECT min(ms) FROM cum WHERE cum.trace_id = g.trace_id AND cum.process IS NOT DISTINCT FROM g.process AND cum.below * 100 >= 90 * g.n) AS p90_ms,
  (SELECT min(ms) FROM cum WHERE cum.trace_id = g.trace_id AND cum.process IS NOT DISTINCT FROM g.process AND cum.below * 100 >= 95 * g.n) AS p95_ms,
  (SELECT min(ms) FROM cum WHERE cum.trace_id = g.trace_id AND cum.process IS NOT DISTINCT FROM g.process AND cum.below * 100 >= 99 * g.n) AS p99_ms
FROM g
