-- Slowest system_server binder replies with the first nested work, top 20 per trace.
WITH s AS (SELECT DISTINCT * FROM slice),
tt AS (SELECT DISTINCT * FROM thread_track),
th AS (SELECT DISTINCT * FROM thread),
p AS (SELECT DISTINCT * FROM process),
st AS (
  SELECT s.trace_id, s.id, s.ts, s.dur, s.name, s.depth, s.track_id, th.utid, th.tid,
         th.name AS thread, th.is_main_thread, p.upid, p.pid, p.name AS process
  FROM s JOIN tt ON tt.trace_id = s.trace_id AND tt.id = s.track_id
         JOIN th ON th.trace_id = tt.trace_id AND th.utid = tt.utid
         JOIN p ON p.trace_id = th.trace_id AND p.upid = th.upid),
srv AS (SELECT trace_id, arg_min(pid, upid) AS pid FROM process WHERE name = 'system_server' GROUP BY trace_id),
rep AS (SELECT st.* FROM st JOIN srv ON srv.trace_id = st.trace_id AND srv.pid = st.pid
        WHERE st.name = 'binder reply' AND st.dur > 3000000),
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trace_id, ts ORDER BY dur DESC, id) AS k FROM rep) WHERE k = 1),
kid AS (
  SELECT o.trace_id, o.id AS reply_id, c.name AS child_name,
         row_number() OVER (PARTITION BY o.trace_id, o.id ORDER BY c.ts, c.id) AS k
  FROM one o JOIN s c ON c.trace_id = o.trace_id AND c.track_id = o.track_id AND c.depth = o.depth + 1
   AND c.ts > o.ts AND c.ts < o.ts + o.dur AND c.dur > 50000),
work AS (SELECT o.*, kid.child_name FROM one o LEFT JOIN kid ON kid.trace_id = o.trace_id AND kid.reply_id = o.id AND kid.k = 1),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY trace_id ORDER BY dur DESC, id) AS INTEGER) AS rank FROM work)
SELECT trace_id, rank, id AS reply_id, regexp_replace(regexp_replace(printf('%.6f', dur / 1000000.0), '0+$', ''), '\.$', '.0') || 'ms' AS reply_dur, dur / 1e6 AS reply_dur_value, thread AS server_thread,
       CASE WHEN child_name IS NULL THEN '(untraced CPU work — likely WM lock held or ActivityStarter)'
     WHEN lower(child_name) LIKE '%createsurface%' THEN 'Creating window surface (WM transition)'
     WHEN lower(child_name) LIKE '%setmode%' OR lower(child_name) LIKE '%ipower%' THEN 'Power HAL mode change'
     WHEN lower(child_name) LIKE '%windowinfos%' THEN 'Window info update to input/accessibility'
     WHEN lower(child_name) LIKE '%relayoutwindow%' THEN 'Window relayout'
     WHEN lower(child_name) LIKE '%addwindow%' THEN 'Adding new window'
     WHEN lower(child_name) LIKE '%removewindow%' THEN 'Removing window'
     WHEN lower(child_name) LIKE '%transition%' THEN 'WM Shell transition'
     WHEN lower(child_name) LIKE '%startactivity%' THEN 'Starting activity'
     WHEN lower(child_name) LIKE '%resolveintent%' OR lower(child_name) LIKE '%resolveactivity%' THEN 'Resolving intent/activity'
     ELSE child_name END AS server_work
FROM r WHERE rank <= 20
