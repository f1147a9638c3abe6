-- Binder calls with the linked replies and who answered them.
WITH st AS (
  SELECT DISTINCT s.trace_id, s.id, s.ts, s.dur, s.name, th.name AS thread, p.name AS process
  FROM slice s JOIN thread_track tt ON tt.trace_id = s.trace_id AND tt.id = s.track_id
  JOIN thread th ON th.trace_id = tt.trace_id AND th.utid = tt.utid
  JOIN process p ON p.trace_id = th.trace_id AND p.upid = th.upid),
r AS (
  SELECT DISTINCT f.slice_out, st.* FROM flow f JOIN st ON st.trace_id = f.trace_id AND st.id = f.slice_in
  WHERE st.name = 'binder reply')
SELECT c.trace_id, c.id AS call_id, c.ts AS call_ts, c.dur AS call_dur, c.process AS caller_process,
  c.thread AS caller_thread, r.id AS reply_id, r.ts AS reply_ts, r.dur AS reply_dur,
  r.process AS server_process, r.thread AS server_thread
FROM st c LEFT JOIN r ON r.trace_id = c.trace_id AND r.slice_out = c.id
WHERE c.name = 'binder transaction'
