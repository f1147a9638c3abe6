-- Blocker kind of every slice name.
SELECT trace_id, id, name,
  CASE WHEN name = 'binder transaction' THEN 'BINDER CALL — main thread blocked waiting on system_server'
     WHEN name = 'postAndWait' THEN 'RENDER WAIT — main thread blocked waiting for RenderThread (buffer full)'
     WHEN lower(name) LIKE 'dispatchinputevent%' THEN 'INPUT HANDLING — ' || name
     WHEN lower(name) LIKE 'inflation%' OR lower(name) LIKE 'inflate%' THEN 'LAYOUT INFLATE — ' || name
     WHEN lower(name) LIKE '%gc%' OR lower(name) LIKE '%concurrent%' THEN 'GARBAGE COLLECTION — ' || name
     WHEN lower(name) LIKE 'measure%' OR lower(name) LIKE 'layout%' THEN 'MEASURE/LAYOUT — ' || name
     WHEN lower(name) LIKE 'draw%' THEN 'DRAWING — ' || name
     WHEN lower(name) LIKE '%contentprovider%' OR lower(name) LIKE '%query%' THEN 'DATABASE/PROVIDER QUERY — ' || name
     WHEN lower(name) LIKE '%lock%' OR lower(name) LIKE '%contention%' THEN 'LOCK CONTENTION — ' || name
     WHEN lower(name) LIKE 'choreographer%' THEN 'CHOREOGRAPHER — ' || name
     WHEN lower(name) LIKE '%sharedpreferences%' THEN 'DISK I/O (SharedPrefs) — ' || name
     ELSE name END AS what_blocked
FROM (SELECT DISTINCT * FROM slice)
