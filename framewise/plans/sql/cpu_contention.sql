-- Processes that held the CPU while main threads waited for it during janky frames.
WITH fr AS (
  SELECT DISTINCT f.trace_id, p.upid, f.id, p.name AS app, f.ts, f.ts + f.dur AS stop
  FROM actual_frame_timeline_slice f JOIN process_track pt ON pt.trace_id = f.trace_id AND pt.id = f.track_id
  JOIN process p ON p.trace_id = pt.trace_id AND p.upid = pt.upid
  WHERE f.jank_type NOT IN ('None', 'Buffer Stuffing') AND f.dur > 0),
sc AS (SELECT DISTINCT * FROM sched),
th AS (SELECT DISTINCT trace_id, utid, upid, is_main_thread FROM thread),
waits AS (
  SELECT w.trace_id, w.id, w.utid, th.upid, w.ts, w.ts + w.dur AS stop,
    (SELECT n.cpu FROM sc n WHERE n.trace_id = w.trace_id AND n.utid = w.utid AND n.ts >= w.ts + w.dur
     ORDER BY n.ts, n.id LIMIT 1) AS cpu
  FROM (SELECT DISTINCT * FROM thread_state WHERE state IN ('R', 'R+') AND dur > 0) w
  JOIN th ON th.trace_id = w.trace_id AND th.utid = w.utid AND th.is_main_thread = 1),
runs AS (
  SELECT sc.trace_id, sc.cpu, sc.utid, p.name AS rival, sc.ts, sc.ts + sc.dur AS stop
  FROM sc LEFT JOIN th ON th.trace_id = sc.trace_id AND th.utid = sc.utid
  LEFT JOIN (SELECT DISTINCT * FROM process) p ON p.trace_id = th.trace_id AND p.upid = th.upid
  WHERE sc.dur > 0 AND p.pid IS DISTINCT FROM 0),
delay AS (
  SELECT fr.trace_id, fr.id AS frame_id, w.id AS wait_id, w.utid, w.cpu, fr.app,
    greatest(fr.ts, w.ts) AS ts, least(fr.stop, w.stop) AS stop
  FROM fr JOIN waits w ON w.trace_id = fr.trace_id AND w.upid = fr.upid AND w.ts < fr.stop AND w.stop > fr.ts),
part AS (
  SELECT d.trace_id, frame_id, wait_id, app, rival, greatest(d.ts, r.ts) AS a, least(d.stop, r.stop) AS b
  FROM delay d JOIN runs r ON r.trace_id = d.trace_id AND r.cpu = d.cpu AND r.utid <> d.utid
   AND r.ts < d.stop AND r.stop > d.ts),
apart AS (
  SELECT *, greatest(a, max(b) OVER (PARTITION BY trace_id, frame_id, wait_id, rival ORDER BY a, b
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS free FROM part)
SELECT app, rival, count(DISTINCT (trace_id, frame_id)) AS janky_frames,
  CAST(sum(greatest(b - free, 0)) AS BIGINT) AS wait_ns
FROM apart GROUP BY app, rival
