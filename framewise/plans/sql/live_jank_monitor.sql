-- The monitor's printed block per dump.
WITH d AS (SELECT DISTINCT * FROM gfx_dumps),
v AS (
  SELECT regexp_extract(path, '^gfxdumps/([^/]+)/([^/]+)/([0-9]{8}_[0-9]{6})\.txt$', 1) AS device_id,
         regexp_extract(path, '^gfxdumps/([^/]+)/([^/]+)/([0-9]{8}_[0-9]{6})\.txt$', 2) AS package,
         try_strptime(regexp_extract(path, '^gfxdumps/([^/]+)/([^/]+)/([0-9]{8}_[0-9]{6})\.txt$', 3), '%Y%m%d_%H%M%S') AS captured_at,
         received_at, text
  FROM d WHERE regexp_matches(path, '^gfxdumps/([^/]+)/([^/]+)/([0-9]{8}_[0-9]{6})\.txt$')),
snap AS (SELECT * FROM v WHERE captured_at IS NOT NULL)
SELECT device_id, package, captured_at, received_at,
  '[' || strftime(captured_at, '%H:%M:%S') || '] ' || coalesce(regexp_replace(list_filter(string_split(text, chr(10)), lambda x: contains(x, 'Total frames rendered:'))[1], chr(13) || '$', ''), '') || ' | ' || coalesce(regexp_replace(list_filter(string_split(text, chr(10)), lambda x: contains(x, 'Janky frames:'))[1], chr(13) || '$', ''), '') || chr(10)
  || '           ' || coalesce(regexp_replace(list_filter(string_split(text, chr(10)), lambda x: contains(x, '50th percentile:'))[1], chr(13) || '$', ''), '') || ' | ' || coalesce(regexp_replace(list_filter(string_split(text, chr(10)), lambda x: contains(x, '90th percentile:'))[1], chr(13) || '$', ''), '') || ' | ' || coalesce(regexp_replace(list_filter(string_split(text, chr(10)), lambda x: contains(x, '95th percentile:'))[1], chr(13) || '$', ''), '') || ' | ' || coalesce(regexp_replace(list_filter(string_split(text, chr(10)), lambda x: contains(x, '99th percentile:'))[1], chr(13) || '$', ''), '') || chr(10)
  || '           ' || coalesce(regexp_replace(list_filter(string_split(text, chr(10)), lambda x: contains(x, 'Number Missed Vsync:'))[1], chr(13) || '$', ''), '') || ' | ' || coalesce(regexp_replace(list_filter(string_split(text, chr(10)), lambda x: contains(x, 'Number Slow UI thread:'))[1], chr(13) || '$', ''), '')
  || CASE WHEN coalesce(regexp_replace(list_filter(string_split(text, chr(10)), lambda x: contains(x, 'Number Slow bitmap uploads:'))[1], chr(13) || '$', ''), '') <> ''
          THEN chr(10) || '           ' || coalesce(regexp_replace(list_filter(string_split(text, chr(10)), lambda x: contains(x, 'Number Slow bitmap uploads:'))[1], chr(13) || '$', ''), '') || ' | ' || coalesce(regexp_replace(list_filter(string_split(text, chr(10)), lambda x: contains(x, 'Number Slow issue draw commands:'))[1], chr(13) || '$', ''), '')
          ELSE '' END AS block
FROM snap WHERE coalesce(regexp_replace(list_filter(string_split(text, chr(10)), lambda x: contains(x, 'Janky frames:'))[1], chr(13) || '$', ''), '') <> ''
