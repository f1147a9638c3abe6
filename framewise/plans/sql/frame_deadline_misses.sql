-- How often and how late frames end after their expected deadline, per app.
WITH e AS (SELECT DISTINCT * FROM expected_frame_timeline_slice),
f AS (SELECT DISTINCT * FROM actual_frame_timeline_slice),
pt AS (SELECT DISTINCT * FROM process_track),
p AS (SELECT DISTINCT * FROM process),
fp AS (
  SELECT f.trace_id, f.id, f.ts, f.dur, f.name, f.jank_type, f.jank_tag, f.present_type,
         f.on_time_finish, p.upid, p.pid, p.name AS process
  FROM f JOIN pt ON pt.trace_id = f.trace_id AND pt.id = f.track_id
         JOIN p ON p.trace_id = pt.trace_id AND p.upid = pt.upid),
pairs AS (
  SELECT f.trace_id, p.name AS process,
         (f.ts + f.dur) - (e.ts + e.dur) AS lateness
  FROM e JOIN f ON f.trace_id = e.trace_id AND f.name = e.name AND f.upid = e.upid
         JOIN pt ON pt.trace_id = f.trace_id AND pt.id = f.track_id
         JOIN p ON p.trace_id = pt.trace_id AND p.upid = pt.upid
  WHERE f.dur >= 0)
SELECT trace_id, process, count(*) AS pairs, count(*) FILTER (WHERE lateness > 0) AS late_pairs,
       100.0 * count(*) FILTER (WHERE lateness > 0) / count(*) AS late_pct,
       avg(lateness) FILTER (WHERE lateness > 0) / 1e6 AS avg_late_ms,
       max(lateness) FILTER (WHERE lateness > 0) / 1e6 AS max_late_ms
FROM pairs GROUP BY trace_id, process
