-- Processes whose name matches 'settings'.
SELECT DISTINCT * FROM process WHERE name ILIKE '%settings%'
