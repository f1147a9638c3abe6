-- Binder calls and replies over 1 ms in the window, in time order.
WITH s AS (SELECT DISTINCT * FROM slice),
tt AS (SELECT DISTINCT * FROM thread_track),
th AS (SELECT DISTINCT * FROM thread),
p AS (SELECT DISTINCT * FROM process),
st AS (
  SELECT s.trace_id, s.id, s.ts, s.dur, s.name, s.depth, s.track_id, th.utid, th.tid,
         th.name AS thread, th.is_main_thread, p.upid, p.pid, p.name AS process
  FROM s JOIN tt ON tt.trace_id = s.trace_id AND tt.id = s.track_id
         JOIN th ON th.trace_id = tt.trace_id AND th.utid = tt.utid
         JOIN p ON p.trace_id = th.trace_id AND p.upid = th.upid)
SELECT trace_id, CAST(row_number() OVER (PARTITION BY trace_id ORDER BY ts, id) AS INTEGER) AS rank,
       id, ts, dur / 1e6 AS dur_ms, name, thread, process, depth
FROM st WHERE name IN ('binder transaction', 'binder reply') AND dur > 1000000
  AND ts BETWEEN 0 AND 1000000000000000
