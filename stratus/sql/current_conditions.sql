-- Newest reading and newest three-day mean of every listed location.
WITH reading AS (
    SELECT * FROM clean_weather
    QUALIFY row_number() OVER (PARTITION BY location ORDER BY fetched_at DESC, processed_at DESC, id) = 1
), mean AS (
    SELECT * FROM weather_3day_agg
    QUALIFY row_number() OVER (PARTITION BY location ORDER BY window_end DESC, aggregated_at DESC, id) = 1
)
SELECT l.location, r.fetched_at, r.last_updated, r.temp_c, r.temp_f, r.condition,
       m.window_end, m.avg_temp_f, r.temp_f - m.avg_temp_f AS departure_f
FROM (SELECT DISTINCT location FROM locations) l
LEFT JOIN reading r USING (location)
LEFT JOIN mean m USING (location)
