-- Strictly janky frames.
SELECT DISTINCT * FROM actual_frame_timeline_slice WHERE jank_type IS NOT NULL AND jank_type <> 'None' AND jank_type <> 'Buffer Stuffing'
