-- Render-wait explanation of every slice name.
SELECT trace_id, id, name,
  CASE WHEN lower(name) LIKE '%dequeue%' OR lower(name) LIKE '%waitforbuffer%' THEN 'BUFFER FULL — all buffer slots queued, waiting for SF to consume'
       WHEN lower(name) LIKE '%gpu%' THEN 'GPU BEHIND — GPU hasn''t finished previous frame'
       WHEN lower(name) LIKE '%flush%' THEN 'GPU COMMAND FLUSH — sending draw commands to GPU'
       WHEN lower(name) LIKE '%vulkan%' THEN 'VULKAN SUBMIT — submitting work to GPU'
       WHEN lower(name) LIKE '%queuebuffer%' THEN 'QUEUE BUFFER — handing buffer to SurfaceFlinger'
       ELSE '' END AS explanation
FROM (SELECT DISTINCT * FROM slice)
