-- Slice names on one line.
SELECT trace_id, id, name, replace(name, chr(10), ' ') AS operation FROM (SELECT DISTINCT * FROM slice)
