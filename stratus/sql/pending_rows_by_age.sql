-- Pending rows fetched more than 70 minutes before the run, per location.
WITH queue AS (
  SELECT id, any_value(location) AS location, any_value(fetched_at) AS fetched_at FROM raw_weather r
  WHERE NOT EXISTS (SELECT 1 FROM clean_weather c WHERE c.raw_id = r.id)
  GROUP BY id HAVING count(processed_at) = 0
)
SELECT location, count(*) AS overdue, min(fetched_at) AS oldest_fetched_at,
       (epoch_us(TIMESTAMP '2025-12-01') - epoch_us(min(fetched_at))) / 60000000.0 AS oldest_age_min
FROM queue WHERE fetched_at < TIMESTAMP '2025-12-01' - INTERVAL 70 MINUTE GROUP BY location
