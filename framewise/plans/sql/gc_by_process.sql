-- GC slice time per process name, top 10 per trace.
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
g AS (SELECT trace_id, process, count(*) AS gc_count, CAST(sum(dur) AS BIGINT) // 1000000 AS total_gc_ms,
             max(dur) // 1000000 AS worst_gc_ms
      FROM st WHERE dur > 100000 AND (lower(name) LIKE '%gc%' OR lower(name) LIKE '%concurrent copying%' OR lower(name) LIKE '%young%')
      GROUP BY trace_id, process),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY trace_id ORDER BY total_gc_ms DESC, process ASC NULLS LAST) AS INTEGER) AS rank FROM g)
SELECT * FROM r WHERE rank <= 10
