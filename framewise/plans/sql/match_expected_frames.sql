-- Expected and actual frames with equal token and process.
WITH e AS (SELECT DISTINCT * FROM expected_frame_timeline_slice),
f AS (SELECT DISTINCT * FROM actual_frame_timeline_slice)
SELECT e.trace_id, f.id AS actual_id, e.id AS expected_id, e.name, e.upid, e.ts AS expected_ts,
       e.dur AS expected_dur, f.ts AS actual_ts, f.dur AS actual_dur, f.jank_type, f.on_time_finish
FROM e JOIN f ON f.trace_id = e.trace_id AND f.name = e.name AND f.upid = e.upid
