-- Rows stored per hourly poll cycle and how long storing them took.
WITH ids AS (SELECT DISTINCT id, fetched_at FROM raw_weather),
cycles AS (
  SELECT date_trunc('hour', fetched_at) AS cycle, count(*) AS rows, min(fetched_at) AS first_at, max(fetched_at) AS last_at
  FROM ids GROUP BY 1
)
SELECT cycle, rows, first_at, last_at, (epoch_us(last_at) - epoch_us(first_at)) / 1000000.0 AS span_s,
       CASE WHEN last_at <> first_at THEN (rows - 1) / ((epoch_us(last_at) - epoch_us(first_at)) / 1000000.0) END AS rate
FROM cycles
