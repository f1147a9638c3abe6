-- Main threads.
SELECT DISTINCT * FROM thread WHERE is_main_thread = 1
