-- Unbroken runs of clock hours without a stored poll, per listed location.
WITH polled AS (SELECT DISTINCT location, date_trunc('hour', fetched_at) AS hour FROM raw_weather),
hours AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM polled),
missed AS (
  SELECT k.location, h.hour, row_number() OVER (PARTITION BY k.location ORDER BY h.hour) AS n
  FROM (SELECT DISTINCT location FROM locations) k CROSS JOIN hours h
  WHERE NOT EXISTS (SELECT 1 FROM polled p WHERE p.location = k.location AND p.hour = h.hour)
)
SELECT location, min(hour) AS first_missed, max(hour) AS last_missed, count(*) AS missed_hours
FROM missed GROUP BY location, hour - n * INTERVAL 1 HOUR
