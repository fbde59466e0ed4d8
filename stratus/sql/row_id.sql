-- Deterministic ids from 'raw', the location and the fetch time.
WITH r AS (
  SELECT DISTINCT id, location, fetched_at,
         md5('raw:' || location || ':' || strftime(fetched_at, '%Y-%m-%d %H:%M:%S.%f')) AS h
  FROM raw_weather
)
SELECT id, location, fetched_at, substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS natural_id FROM r
