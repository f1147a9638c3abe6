-- Time-weighted mean frequency per trace and CPU.
WITH s AS (
  SELECT DISTINCT c.trace_id, k.cpu, c.id, c.ts, c.value FROM counter c
  JOIN cpu_counter_track k ON k.trace_id = c.trace_id AND k.id = c.track_id WHERE k.name = 'cpufreq'),
h AS (SELECT *, coalesce(lead(ts) OVER (PARTITION BY trace_id, cpu ORDER BY ts, id) - ts, 0) AS held FROM s)
SELECT trace_id, cpu, max(ts) - min(ts) AS covered_ns,
  sum(value * held) / nullif(max(ts) - min(ts), 0) / 1000 AS avg_mhz
FROM h GROUP BY trace_id, cpu
