-- Longest depth-0 main-thread slices over 5 ms, top 25 per trace.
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
      FROM st WHERE is_main_thread = 1 AND dur > 5000000 AND depth = 0 AND name NOT IN ('VSYNC-app', 'VSYNC-sf'))
SELECT trace_id, rank, id, process, dur // 1000000 AS dur_ms, replace(name, chr(10), ' ') AS operation
FROM r WHERE rank <= 25
