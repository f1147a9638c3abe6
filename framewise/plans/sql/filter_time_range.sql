-- Thread states starting in a closed range.
SELECT DISTINCT * FROM thread_state WHERE ts BETWEEN 259500000000000 AND 300000000000000
