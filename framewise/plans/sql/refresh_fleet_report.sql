-- Daily jank per app over all traces of one delivery to an empty store.
WITH fp AS (
  SELECT DISTINCT f.trace_id, f.id, f.dur, p.name AS process,
    f.jank_type IS NOT NULL AND f.jank_type NOT IN ('None', 'Buffer Stuffing') AS janky,
    regexp_extract(f.trace_id, '^.+_([0-9]{8}_[0-9]{6})$', 1) AS stamp
  FROM actual_frame_timeline_slice f JOIN process_track pt ON pt.trace_id = f.trace_id AND pt.id = f.track_id
  JOIN process p ON p.trace_id = pt.trace_id AND p.upid = pt.upid)
SELECT CAST(try_strptime(stamp, '%Y%m%d_%H%M%S') AS DATE) AS capture_date, process,
  count(DISTINCT trace_id) AS traces, count(*) AS total_frames, count(*) FILTER (WHERE janky) AS janky_frames,
  100.0 * count(*) FILTER (WHERE janky) / count(*) AS janky_pct,
  CAST(coalesce(sum(dur) FILTER (WHERE janky), 0) AS BIGINT) // 1000000 AS total_jank_ms,
  max(dur) FILTER (WHERE janky) // 1000000 AS worst_frame_ms
FROM fp GROUP BY ALL
