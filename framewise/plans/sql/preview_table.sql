-- First 10 processes per trace by upid.
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY trace_id ORDER BY upid) AS INTEGER) AS rank FROM (SELECT DISTINCT * FROM process))
WHERE rank <= 10
