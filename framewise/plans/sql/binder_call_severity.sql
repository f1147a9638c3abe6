-- Slowest main-thread binder calls graded by severity.
WITH s AS (SELECT DISTINCT * FROM slice),
tt AS (SELECT DISTINCT * FROM thread_track),
th AS (SELECT DISTINCT * FROM thread),
p AS (SELECT DISTINCT * FROM process),
st AS (
  SELECT s.trace_id, s.id, s.ts, s.dur, s.name, s.depth, s.track_id, th.utid, th.tid,
         th.name AS thread, th.is_main_thread, p.upid, p.pid, p.name AS process
  FROM s JOIN tt ON tt.trace_id = s.trace_id AND tt.id = s.track_id
         JOIN th ON th.trace_id = tt.trace_id AND th.utid = tt.utid
         JOIN p ON p.trace_id = th.trace_id AND p.upid = th.upid),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY trace_id ORDER BY dur DESC, id) AS INTEGER) AS rank
      FROM st WHERE is_main_thread = 1 AND name = 'binder transaction' AND dur > 3000000)
SELECT trace_id, rank, id, process AS caller_app, regexp_replace(regexp_replace(printf('%.6f', dur / 1000000.0), '0+$', ''), '\.$', '.0') || 'ms' AS blocked_for, dur / 1e6 AS blocked_for_value,
       CASE WHEN dur > 15000000 THEN '*** CRITICAL — likely WM lock or activity start ***'
            WHEN dur > 8000000 THEN '** HIGH — may cause visible jank **'
            WHEN dur > 3000000 THEN '* MODERATE — contributes to frame drops *' ELSE 'low' END AS severity
FROM r WHERE rank <= 20
