-- Whole and exact fractional millisecond labels of slice durations.
SELECT trace_id, id, dur, (dur // 1000000) || 'ms' AS whole_label, regexp_replace(regexp_replace(printf('%.6f', dur / 1000000.0), '0+$', ''), '\.$', '.0') || 'ms' AS frac_label
FROM (SELECT DISTINCT * FROM slice)
