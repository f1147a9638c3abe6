-- Slices over 2 ms whose name contains a render-wait pattern.
SELECT DISTINCT * FROM slice
WHERE dur > 2000000 AND (lower(name) LIKE '%dequeue%' OR lower(name) LIKE '%waitfor%'
  OR lower(name) LIKE '%queuebuffer%' OR lower(name) LIKE '%gpu%' OR lower(name) LIKE '%flush%'
  OR lower(name) LIKE '%vulkan%')
