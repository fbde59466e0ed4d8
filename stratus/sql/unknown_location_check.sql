-- Stored locations that the key table does not list.
WITH ids AS (SELECT DISTINCT id, location, fetched_at FROM raw_weather)
SELECT location, count(*) AS rows, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM ids WHERE location NOT IN (SELECT location FROM locations) GROUP BY location
