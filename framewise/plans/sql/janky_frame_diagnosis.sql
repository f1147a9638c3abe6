-- Time of each janky frame covered by binder calls, layout, garbage collection and render waits.
WITH fr AS (
  SELECT DISTINCT f.trace_id, f.id, f.ts, f.dur, f.jank_type, p.upid, p.name AS process
  FROM actual_frame_timeline_slice f JOIN process_track pt ON pt.trace_id = f.trace_id AND pt.id = f.track_id
  JOIN process p ON p.trace_id = pt.trace_id AND p.upid = pt.upid
  WHERE f.jank_type NOT IN ('None', 'Buffer Stuffing') AND f.dur > 0),
st AS (
  SELECT s.trace_id, s.ts, s.dur, s.name, th.name AS thread, th.is_main_thread AS main, th.upid
  FROM slice s JOIN thread_track tt ON tt.trace_id = s.trace_id AND tt.id = s.track_id
  JOIN thread th ON th.trace_id = tt.trace_id AND th.utid = tt.utid
  JOIN process p ON p.trace_id = th.trace_id AND p.upid = th.upid WHERE s.dur > 0),
work AS (
  SELECT 'binder' AS kind, * FROM st WHERE main = 1 AND name = 'binder transaction'
  UNION ALL SELECT 'layout', * FROM st WHERE main = 1 AND regexp_matches(name, '^(inflate|inflation|measure|layout)', 'i')
  UNION ALL SELECT 'gc', * FROM st WHERE regexp_matches(name, 'gc|concurrent copying', 'i')
  UNION ALL SELECT 'render', * FROM st WHERE regexp_matches(thread, '^renderthread', 'i')
    AND regexp_matches(name, 'dequeue|waitfor|queuebuffer|gpu|flush|vulkan', 'i')),
part AS (
  SELECT fr.trace_id, fr.id, w.kind, greatest(fr.ts, w.ts) AS a, least(fr.ts + fr.dur, w.ts + w.dur) AS b
  FROM fr JOIN work w ON w.trace_id = fr.trace_id AND w.upid = fr.upid
   AND w.ts < fr.ts + fr.dur AND w.ts + w.dur > fr.ts),
apart AS (
  SELECT *, greatest(a, max(b) OVER (PARTITION BY trace_id, id, kind ORDER BY a, b
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS free FROM part),
total AS (SELECT trace_id, id, kind, sum(greatest(b - free, 0)) AS ns FROM apart GROUP BY ALL)
SELECT fr.trace_id, fr.id AS frame_id, fr.process, fr.jank_type, fr.dur,
  CAST(coalesce(sum(ns) FILTER (WHERE kind = 'binder'), 0) AS BIGINT) AS binder_ns,
  CAST(coalesce(sum(ns) FILTER (WHERE kind = 'layout'), 0) AS BIGINT) AS layout_ns,
  CAST(coalesce(sum(ns) FILTER (WHERE kind = 'gc'), 0) AS BIGINT) AS gc_ns,
  CAST(coalesce(sum(ns) FILTER (WHERE kind = 'render'), 0) AS BIGINT) AS render_wait_ns
FROM fr LEFT JOIN total ON total.trace_id = fr.trace_id AND total.id = fr.id
GROUP BY fr.trace_id, fr.id, fr.process, fr.jank_type, fr.dur
