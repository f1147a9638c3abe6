-- Distinct rows and unresolved references per table and trace.
SELECT 'process' AS table_name, x.trace_id, count(*) AS rows, count(*) FILTER (WHERE false) AS orphans FROM (SELECT DISTINCT * FROM process) x  GROUP BY x.trace_id
UNION ALL SELECT 'cpu_counter_track' AS table_name, x.trace_id, count(*) AS rows, count(*) FILTER (WHERE false) AS orphans FROM (SELECT DISTINCT * FROM cpu_counter_track) x  GROUP BY x.trace_id
UNION ALL SELECT 'thread' AS table_name, x.trace_id, count(*) AS rows, count(*) FILTER (WHERE x.upid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM process r WHERE r.trace_id = x.trace_id AND r.upid = x.upid)) AS orphans FROM (SELECT DISTINCT * FROM thread) x  GROUP BY x.trace_id
UNION ALL SELECT 'process_track' AS table_name, x.trace_id, count(*) AS rows, count(*) FILTER (WHERE x.upid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM process r WHERE r.trace_id = x.trace_id AND r.upid = x.upid)) AS orphans FROM (SELECT DISTINCT * FROM process_track) x  GROUP BY x.trace_id
UNION ALL SELECT 'thread_track' AS table_name, x.trace_id, count(*) AS rows, count(*) FILTER (WHERE x.utid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM thread r WHERE r.trace_id = x.trace_id AND r.utid = x.utid)) AS orphans FROM (SELECT DISTINCT * FROM thread_track) x  GROUP BY x.trace_id
UNION ALL SELECT 'slice' AS table_name, x.trace_id, count(*) AS rows, count(*) FILTER (WHERE x.track_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM thread_track r WHERE r.trace_id = x.trace_id AND r.id = x.track_id)) AS orphans FROM (SELECT DISTINCT * FROM slice) x  GROUP BY x.trace_id
UNION ALL SELECT 'actual_frame_timeline_slice' AS table_name, x.trace_id, count(*) AS rows, count(*) FILTER (WHERE (x.track_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM process_track r WHERE r.trace_id = x.trace_id AND r.id = x.track_id)) OR (x.upid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM process r WHERE r.trace_id = x.trace_id AND r.upid = x.upid))) AS orphans FROM (SELECT DISTINCT * FROM actual_frame_timeline_slice) x  GROUP BY x.trace_id
UNION ALL SELECT 'expected_frame_timeline_slice' AS table_name, x.trace_id, count(*) AS rows, count(*) FILTER (WHERE x.upid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM process r WHERE r.trace_id = x.trace_id AND r.upid = x.upid)) AS orphans FROM (SELECT DISTINCT * FROM expected_frame_timeline_slice) x  GROUP BY x.trace_id
UNION ALL SELECT 'thread_state' AS table_name, x.trace_id, count(*) AS rows, count(*) FILTER (WHERE x.utid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM thread r WHERE r.trace_id = x.trace_id AND r.utid = x.utid)) AS orphans FROM (SELECT DISTINCT * FROM thread_state) x  GROUP BY x.trace_id
UNION ALL SELECT 'counter' AS table_name, x.trace_id, count(*) AS rows, count(*) FILTER (WHERE x.track_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cpu_counter_track r WHERE r.trace_id = x.trace_id AND r.id = x.track_id)) AS orphans FROM (SELECT DISTINCT * FROM counter) x  GROUP BY x.trace_id
