-- pid and name of processes matching 'settings'.
SELECT trace_id, pid, name FROM (SELECT DISTINCT * FROM process) WHERE name ILIKE '%settings%'
