-- Locations with two or more snapshots for one UTC day.
SELECT location, CAST(timezone('UTC', window_end) AS DATE) AS day, count(*) AS snapshots,
       min(avg_temp_f) AS min_avg_temp_f, max(avg_temp_f) AS max_avg_temp_f
FROM weather_3day_agg GROUP BY 1, 2 HAVING count(*) >= 2
