-- cpufreq samples with their CPU.
WITH c AS (SELECT DISTINCT * FROM counter), k AS (SELECT DISTINCT * FROM cpu_counter_track)
SELECT c.trace_id, c.id, c.ts, k.cpu, c.value
FROM c JOIN k ON k.trace_id = c.trace_id AND k.id = c.track_id WHERE k.name = 'cpufreq'
