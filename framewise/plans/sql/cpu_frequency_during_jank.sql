-- cpufreq samples inside strictly janky frames, per CPU.
WITH f AS (SELECT DISTINCT * FROM actual_frame_timeline_slice),
pt AS (SELECT DISTINCT * FROM process_track), p AS (SELECT DISTINCT * FROM process),
jank AS (
  SELECT f.trace_id, f.ts, f.ts + f.dur AS te FROM f
  JOIN pt ON pt.trace_id = f.trace_id AND pt.id = f.track_id JOIN p ON p.trace_id = pt.trace_id AND p.upid = pt.upid
  WHERE f.jank_type IS NOT NULL AND f.jank_type <> 'None' AND f.jank_type <> 'Buffer Stuffing' AND f.dur > 0),
c AS (SELECT DISTINCT * FROM counter), k AS (SELECT DISTINCT * FROM cpu_counter_track),
smp AS (SELECT c.trace_id, c.id, c.ts, k.cpu, c.value FROM c JOIN k ON k.trace_id = c.trace_id AND k.id = c.track_id WHERE k.name = 'cpufreq'),
hit AS (SELECT * FROM smp WHERE EXISTS (SELECT 1 FROM jank j WHERE j.trace_id = smp.trace_id AND smp.ts >= j.ts AND smp.ts < j.te))
SELECT trace_id, cpu, count(*) AS samples, CAST(trunc(min(value) / 1000) AS BIGINT) AS min_mhz,
       CAST(trunc(max(value) / 1000) AS BIGINT) AS max_mhz, CAST(trunc(avg(value) / 1000) AS BIGINT) AS avg_mhz
FROM hit GROUP BY trace_id, cpu
