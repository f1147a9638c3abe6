-- Stretches in which an app kept janking: strictly janky frames at most 100 ms apart.
WITH fr AS (
  SELECT DISTINCT f.trace_id, p.upid, f.id, p.name AS process, f.ts, f.dur, f.ts + f.dur AS stop
  FROM actual_frame_timeline_slice f JOIN process_track pt ON pt.trace_id = f.trace_id AND pt.id = f.track_id
  JOIN process p ON p.trace_id = pt.trace_id AND p.upid = pt.upid
  WHERE f.jank_type NOT IN ('None', 'Buffer Stuffing') AND f.dur > 0),
seen AS (
  SELECT *, max(stop) OVER (PARTITION BY trace_id, upid ORDER BY ts, id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy FROM fr),
numbered AS (
  SELECT *, sum(CASE WHEN ts - busy <= 100000000 THEN 0 ELSE 1 END)
              OVER (PARTITION BY trace_id, upid ORDER BY ts, id ROWS UNBOUNDED PRECEDING) AS episode FROM seen),
ep AS (
  SELECT trace_id, upid, min(ts) AS start_ns, max(stop) AS end_ns, process, count(*) AS janky_frames,
    CAST(sum(greatest(stop - greatest(ts, coalesce(busy, ts)), 0)) AS BIGINT) AS jank_ns,
    first(id ORDER BY dur DESC, ts, id) AS worst_frame_id
  FROM numbered GROUP BY trace_id, upid, process, episode)
SELECT *, CAST(row_number() OVER (PARTITION BY trace_id ORDER BY jank_ns DESC, start_ns, upid) AS INTEGER) AS rank
FROM ep
