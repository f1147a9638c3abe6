-- Services that kept main threads waiting during janky frames, over all traces.
WITH fr AS (
  SELECT DISTINCT f.trace_id, f.id, f.ts, f.dur, p.upid
  FROM actual_frame_timeline_slice f JOIN process_track pt ON pt.trace_id = f.trace_id AND pt.id = f.track_id
  JOIN process p ON p.trace_id = pt.trace_id AND p.upid = pt.upid
  WHERE f.jank_type NOT IN ('None', 'Buffer Stuffing') AND f.dur > 0),
st AS (
  SELECT DISTINCT s.*, th.is_main_thread AS main, p.upid, p.name AS process
  FROM slice s JOIN thread_track tt ON tt.trace_id = s.trace_id AND tt.id = s.track_id
  JOIN thread th ON th.trace_id = tt.trace_id AND th.utid = tt.utid
  JOIN process p ON p.trace_id = th.trace_id AND p.upid = th.upid),
rep AS (SELECT st.* FROM st WHERE name = 'binder reply'
  AND EXISTS (SELECT 1 FROM flow f WHERE f.trace_id = st.trace_id AND f.slice_in = st.id)),
kid AS (
  SELECT r.trace_id, r.id, arg_min(coalesce(c.name, ''), (c.ts, c.id)) AS child
  FROM rep r JOIN slice c ON c.trace_id = r.trace_id AND c.track_id = r.track_id AND c.depth = r.depth + 1
   AND c.ts > r.ts AND c.ts < r.ts + r.dur AND c.dur > 50000 GROUP BY ALL),
served AS (
  SELECT r.trace_id, r.id, r.process AS server_process, nullif(child, '') AS child
  FROM rep r LEFT JOIN kid ON kid.trace_id = r.trace_id AND kid.id = r.id),
named AS (
  SELECT *, CASE WHEN child IS NULL THEN '(untraced CPU work — likely WM lock held or ActivityStarter)'
     WHEN lower(child) LIKE '%createsurface%' THEN 'Creating window surface (WM transition)'
     WHEN lower(child) LIKE '%setmode%' OR lower(child) LIKE '%ipower%' THEN 'Power HAL mode change'
     WHEN lower(child) LIKE '%windowinfos%' THEN 'Window info update to input/accessibility'
     WHEN lower(child) LIKE '%relayoutwindow%' THEN 'Window relayout'
     WHEN lower(child) LIKE '%addwindow%' THEN 'Adding new window'
     WHEN lower(child) LIKE '%removewindow%' THEN 'Removing window'
     WHEN lower(child) LIKE '%transition%' THEN 'WM Shell transition'
     WHEN lower(child) LIKE '%startactivity%' THEN 'Starting activity'
     WHEN lower(child) LIKE '%resolveintent%' OR lower(child) LIKE '%resolveactivity%' THEN 'Resolving intent/activity'
     ELSE child END AS server_work FROM served),
delay AS (
  SELECT DISTINCT c.process AS app, n.server_process, n.server_work, c.trace_id, c.id AS call_id, fr.id AS frame_id,
    least(c.ts + c.dur, fr.ts + fr.dur) - greatest(c.ts, fr.ts) AS ns
  FROM st c JOIN flow f ON f.trace_id = c.trace_id AND f.slice_out = c.id
  JOIN named n ON n.trace_id = f.trace_id AND n.id = f.slice_in
  JOIN fr ON fr.trace_id = c.trace_id AND fr.upid = c.upid AND c.ts < fr.ts + fr.dur AND c.ts + c.dur > fr.ts
  WHERE c.name = 'binder transaction' AND c.main = 1 AND c.dur > 0)
SELECT app, server_process, server_work, count(DISTINCT (trace_id, frame_id)) AS janky_frames,
  count(DISTINCT (trace_id, call_id)) AS calls, CAST(sum(ns) AS BIGINT) AS wait_ns
FROM delay GROUP BY app, server_process, server_work
