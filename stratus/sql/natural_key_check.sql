-- (location, fetched_at) stored under two or more distinct ids.
SELECT location, fetched_at, count(DISTINCT id) AS ids FROM raw_weather GROUP BY location, fetched_at
HAVING count(DISTINCT id) >= 2
