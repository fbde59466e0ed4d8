-- Each stored snapshot's window end minus three days, and whether the stored
-- window start equals it.
SELECT id, location, window_start, window_end, window_end - INTERVAL 3 DAY AS cutoff,
       window_start = window_end - INTERVAL 3 DAY AS consistent
FROM weather_3day_agg
