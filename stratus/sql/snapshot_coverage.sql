-- Per UTC day from the first to the last stored window end: listed keys with a
-- snapshot, and without.
WITH keys AS (SELECT DISTINCT location FROM locations),
stored AS (SELECT DISTINCT location, CAST(timezone('UTC', window_end) AS DATE) AS day FROM weather_3day_agg),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM stored)
SELECT d.day, count(k.location) AS covered, (SELECT count(*) FROM keys) - count(k.location) AS missing
FROM days d LEFT JOIN stored s ON s.day = d.day LEFT JOIN keys k ON k.location = s.location GROUP BY d.day
