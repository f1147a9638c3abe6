-- The capture day that best splits each app's frames into two jank rates.
WITH fr AS (
  SELECT DISTINCT f.trace_id, f.id, p.name AS process, coalesce(f.jank_type NOT IN ('None', 'Buffer Stuffing'), false) AS janky,
    CAST(try_strptime(regexp_extract(f.trace_id, '^(?s:.+)_([0-9]{8}_[0-9]{6})$', 1), '%Y%m%d_%H%M%S') AS DATE) AS day
  FROM actual_frame_timeline_slice f JOIN process_track pt ON pt.trace_id = f.trace_id AND pt.id = f.track_id
  JOIN process p ON p.trace_id = pt.trace_id AND p.upid = pt.upid),
daily AS (SELECT process, day, count(*) AS n, count(*) FILTER (WHERE janky) AS j FROM fr WHERE day IS NOT NULL GROUP BY ALL),
split AS (
  SELECT c.process, c.day, sum(d.n) FILTER (WHERE d.day < c.day) AS nb, coalesce(sum(d.j) FILTER (WHERE d.day < c.day), 0) AS jb,
    sum(d.n) FILTER (WHERE d.day >= c.day) AS na, coalesce(sum(d.j) FILTER (WHERE d.day >= c.day), 0) AS ja
  FROM daily c JOIN daily d ON d.process IS NOT DISTINCT FROM c.process GROUP BY c.process, c.day),
side AS (
  SELECT process, day, nb, jb, na, ja, unnest([1, 1, -1]) AS sign, unnest([nb, na, nb + na]) AS n, unnest([jb, ja, jb + ja]) AS j
  FROM split WHERE nb > 0),
scored AS (
  SELECT process, day, nb, jb, na, ja,
    round(sum(sign * (CASE WHEN j > 0 THEN j * ln(j::DOUBLE / n) ELSE 0 END
                      + CASE WHEN n > j THEN (n - j) * ln((n - j)::DOUBLE / n) ELSE 0 END)), 6) AS score
  FROM side GROUP BY process, day, nb, jb, na, ja)
SELECT process, day AS shift_date, score, nb::BIGINT AS frames_before, jb::BIGINT AS janky_before,
  100.0::DOUBLE * jb / nb AS pct_before, na::BIGINT AS frames_after, ja::BIGINT AS janky_after,
  100.0::DOUBLE * ja / na AS pct_after
FROM scored QUALIFY row_number() OVER (PARTITION BY process ORDER BY score DESC, day) = 1
