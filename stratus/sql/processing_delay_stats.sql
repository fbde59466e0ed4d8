-- Seconds from fetch (read as UTC) to clean, per location.
WITH d AS (SELECT location, (epoch_us(processed_at) - epoch_us(fetched_at)) / 1000000.0 AS delay_s FROM clean_weather)
SELECT location, count(*) AS rows, min(delay_s) AS min_delay_s, avg(delay_s) AS avg_delay_s, max(delay_s) AS max_delay_s
FROM d GROUP BY location
