-- Per-dump increments of the cumulative counters, resets restarting the count.
WITH d AS (SELECT DISTINCT * FROM gfx_dumps),
v AS (
  SELECT regexp_extract(path, '^gfxdumps/([^/]+)/([^/]+)/([0-9]{8}_[0-9]{6})\.txt$', 1) AS device_id,
         regexp_extract(path, '^gfxdumps/([^/]+)/([^/]+)/([0-9]{8}_[0-9]{6})\.txt$', 2) AS package,
         try_strptime(regexp_extract(path, '^gfxdumps/([^/]+)/([^/]+)/([0-9]{8}_[0-9]{6})\.txt$', 3), '%Y%m%d_%H%M%S') AS captured_at,
         received_at, text
  FROM d WHERE regexp_matches(path, '^gfxdumps/([^/]+)/([^/]+)/([0-9]{8}_[0-9]{6})\.txt$')),
snap AS (SELECT * FROM v WHERE captured_at IS NOT NULL),
parsed AS (
  SELECT device_id, package, captured_at, received_at,
         TRY_CAST(nullif(regexp_extract(coalesce(regexp_replace(list_filter(string_split(text, chr(10)), lambda x: contains(x, 'Total frames rendered:'))[1], chr(13) || '$', ''), ''), 'Total frames rendered:[^0-9]*([0-9]+)', 1), '') AS BIGINT) AS total_frames,
         TRY_CAST(nullif(regexp_extract(coalesce(regexp_replace(list_filter(string_split(text, chr(10)), lambda x: contains(x, 'Janky frames:'))[1], chr(13) || '$', ''), ''), 'Janky frames:[^0-9]*([0-9]+)', 1), '') AS BIGINT) AS janky_frames,
         TRY_CAST(nullif(regexp_extract(coalesce(regexp_replace(list_filter(string_split(text, chr(10)), lambda x: contains(x, 'Janky frames:'))[1], chr(13) || '$', ''), ''), 'Janky frames:[^(]*\(([0-9]+(\.[0-9]+)?)%\)', 1), '') AS DOUBLE) AS janky_pct,
         TRY_CAST(nullif(regexp_extract(coalesce(regexp_replace(list_filter(string_split(text, chr(10)), lambda x: contains(x, '50th percentile:'))[1], chr(13) || '$', ''), ''), '50th percentile:[^0-9]*([0-9]+)', 1), '') AS BIGINT) AS p50_ms, TRY_CAST(nullif(regexp_extract(coalesce(regexp_replace(list_filter(string_split(text, chr(10)), lambda x: contains(x, '90th percentile:'))[1], chr(13) || '$', ''), ''), '90th percentile:[^0-9]*([0-9]+)', 1), '') AS BIGINT) AS p90_ms,
         TRY_CAST(nullif(regexp_extract(coalesce(regexp_replace(list_filter(string_split(text, chr(10)), lambda x: contains(x, '95th percentile:'))[1], chr(13) || '$', ''), ''), '95th percentile:[^0-9]*([0-9]+)', 1), '') AS BIGINT) AS p95_ms, TRY_CAST(nullif(regexp_extract(coalesce(regexp_replace(list_filter(string_split(text, chr(10)), lambda x: contains(x, '99th percentile:'))[1], chr(13) || '$', ''), ''), '99th percentile:[^0-9]*([0-9]+)', 1), '') AS BIGINT) AS p99_ms,
         TRY_CAST(nullif(regexp_extract(coalesce(regexp_replace(list_filter(string_split(text, chr(10)), lambda x: contains(x, 'Number Missed Vsync:'))[1], chr(13) || '$', ''), ''), 'Number Missed Vsync:[^0-9]*([0-9]+)', 1), '') AS BIGINT) AS missed_vsync, TRY_CAST(nullif(regexp_extract(coalesce(regexp_replace(list_filter(string_split(text, chr(10)), lambda x: contains(x, 'Number Slow UI thread:'))[1], chr(13) || '$', ''), ''), 'Number Slow UI thread:[^0-9]*([0-9]+)', 1), '') AS BIGINT) AS slow_ui_thread,
         TRY_CAST(nullif(regexp_extract(coalesce(regexp_replace(list_filter(string_split(text, chr(10)), lambda x: contains(x, 'Number Slow bitmap uploads:'))[1], chr(13) || '$', ''), ''), 'Number Slow bitmap uploads:[^0-9]*([0-9]+)', 1), '') AS BIGINT) AS slow_bitmap_uploads,
         TRY_CAST(nullif(regexp_extract(coalesce(regexp_replace(list_filter(string_split(text, chr(10)), lambda x: contains(x, 'Number Slow issue draw commands:'))[1], chr(13) || '$', ''), ''), 'Number Slow issue draw commands:[^0-9]*([0-9]+)', 1), '') AS BIGINT) AS slow_draw_commands
  FROM snap WHERE coalesce(regexp_replace(list_filter(string_split(text, chr(10)), lambda x: contains(x, 'Janky frames:'))[1], chr(13) || '$', ''), '') <> ''),
o AS (
  SELECT *, lag(total_frames) OVER w AS pt, lag(janky_frames) OVER w AS pj, row_number() OVER w AS k
  FROM parsed WINDOW w AS (PARTITION BY device_id, package ORDER BY captured_at, received_at))
SELECT device_id, package, captured_at, received_at,
  CASE WHEN total_frames IS NULL OR janky_frames IS NULL THEN NULL WHEN k = 1 THEN total_frames
       WHEN pt IS NULL OR pj IS NULL THEN NULL
       WHEN total_frames < pt OR janky_frames < pj THEN total_frames ELSE total_frames - pt END AS new_frames,
  CASE WHEN total_frames IS NULL OR janky_frames IS NULL THEN NULL WHEN k = 1 THEN janky_frames
       WHEN pt IS NULL OR pj IS NULL THEN NULL
       WHEN total_frames < pt OR janky_frames < pj THEN janky_frames ELSE janky_frames - pj END AS new_janky
FROM o
