-- Server work description of every slice name.
SELECT trace_id, id, name,
  CASE WHEN name IS NULL THEN '(untraced CPU work — likely WM lock held or ActivityStarter)'
     WHEN lower(name) LIKE '%createsurface%' THEN 'Creating window surface (WM transition)'
     WHEN lower(name) LIKE '%setmode%' OR lower(name) LIKE '%ipower%' THEN 'Power HAL mode change'
     WHEN lower(name) LIKE '%windowinfos%' THEN 'Window info update to input/accessibility'
     WHEN lower(name) LIKE '%relayoutwindow%' THEN 'Window relayout'
     WHEN lower(name) LIKE '%addwindow%' THEN 'Adding new window'
     WHEN lower(name) LIKE '%removewindow%' THEN 'Removing window'
     WHEN lower(name) LIKE '%transition%' THEN 'WM Shell transition'
     WHEN lower(name) LIKE '%startactivity%' THEN 'Starting activity'
     WHEN lower(name) LIKE '%resolveintent%' OR lower(name) LIKE '%resolveactivity%' THEN 'Resolving intent/activity'
     ELSE name END AS server_work
FROM (SELECT DISTINCT * FROM slice)
