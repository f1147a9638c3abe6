-- Severity band of every slice duration.
SELECT trace_id, id, dur,
  CASE WHEN dur > 15000000 THEN '*** CRITICAL — likely WM lock or activity start ***'
       WHEN dur > 8000000 THEN '** HIGH — may cause visible jank **'
       WHEN dur > 3000000 THEN '* MODERATE — contributes to frame drops *' ELSE 'low' END AS severity
FROM (SELECT DISTINCT * FROM slice)
