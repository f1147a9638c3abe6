-- Slice durations in whole and fractional ms and fractional us.
SELECT trace_id, id, dur, dur // 1000000 AS dur_ms_whole, dur / 1e6 AS dur_ms, dur / 1e3 AS dur_us
FROM (SELECT DISTINCT * FROM slice)
