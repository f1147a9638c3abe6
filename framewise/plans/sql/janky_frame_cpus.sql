-- Run time and time-weighted mean frequency per janky frame and CPU.
WITH fr AS (
  SELECT DISTINCT f.trace_id, f.id, f.ts, f.dur, p.upid, p.name AS process
  FROM actual_frame_timeline_slice f JOIN process_track pt ON pt.trace_id = f.trace_id AND pt.id = f.track_id
  JOIN process p ON p.trace_id = pt.trace_id AND p.upid = pt.upid
  WHERE f.jank_type NOT IN ('None', 'Buffer Stuffing') AND f.dur > 0),
run AS (
  SELECT DISTINCT s.*, th.upid FROM sched s JOIN thread th ON th.trace_id = s.trace_id AND th.utid = s.utid
  WHERE s.dur > 0 AND (th.is_main_thread = 1 OR lower(th.name) LIKE 'renderthread%')),
piece AS (
  SELECT fr.trace_id, fr.id AS frame_id, fr.process, run.cpu, run.id AS run_id,
    greatest(fr.ts, run.ts) AS a, least(fr.ts + fr.dur, run.ts + run.dur) AS b
  FROM fr JOIN run ON run.trace_id = fr.trace_id AND run.upid = fr.upid
   AND run.ts < fr.ts + fr.dur AND run.ts + run.dur > fr.ts),
s AS (
  SELECT DISTINCT c.trace_id, k.cpu, c.id, c.ts, c.value FROM counter c
  JOIN cpu_counter_track k ON k.trace_id = c.trace_id AND k.id = c.track_id WHERE k.name = 'cpufreq'),
h AS (SELECT *, lead(ts, 1, 9000000000000000000) OVER (PARTITION BY trace_id, cpu ORDER BY ts, id) AS until FROM s),
known AS (
  SELECT p.trace_id, p.frame_id, p.cpu, sum(least(b, until) - greatest(a, ts)) AS ns,
    sum(value * (least(b, until) - greatest(a, ts))) AS weighted
  FROM piece p JOIN h ON h.trace_id = p.trace_id AND h.cpu = p.cpu AND h.ts < p.b AND h.until > p.a
  WHERE h.until > h.ts GROUP BY ALL),
total AS (SELECT trace_id, frame_id, cpu, process, CAST(sum(b - a) AS BIGINT) AS run_ns FROM piece GROUP BY ALL)
SELECT trace_id, frame_id, cpu, process, run_ns, weighted / ns / 1000 AS avg_mhz
FROM total LEFT JOIN known USING (trace_id, frame_id, cpu)
