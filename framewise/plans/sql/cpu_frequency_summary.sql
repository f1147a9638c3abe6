-- Min, max and mean sampled cpufreq per CPU in whole MHz.
WITH c AS (SELECT DISTINCT * FROM counter), k AS (SELECT DISTINCT * FROM cpu_counter_track),
g AS (
  SELECT c.trace_id, k.cpu, CAST(trunc(min(c.value) / 1000) AS BIGINT) AS min_freq_value,
         CAST(trunc(max(c.value) / 1000) AS BIGINT) AS max_freq_value,
         CAST(trunc(avg(c.value) / 1000) AS BIGINT) AS avg_freq_value
  FROM c JOIN k ON k.trace_id = c.trace_id AND k.id = c.track_id WHERE k.name = 'cpufreq'
  GROUP BY c.trace_id, k.cpu)
SELECT trace_id, cpu, min_freq_value || ' MHz' AS min_freq, max_freq_value || ' MHz' AS max_freq,
       avg_freq_value || ' MHz' AS avg_freq, min_freq_value, max_freq_value, avg_freq_value,
       CAST(row_number() OVER (PARTITION BY trace_id ORDER BY cpu) AS INTEGER) AS rank
FROM g
