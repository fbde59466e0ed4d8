-- Raw rows for passing responses of listed keys, one per (location, fetched_at).
WITH ok AS (
  SELECT location, fetched_at, min(payload) AS payload FROM fetch_responses
  WHERE status BETWEEN 200 AND 299 AND location IN (SELECT location FROM locations)
  GROUP BY location, fetched_at
), h AS (
  SELECT *, md5('raw:' || location || ':' || strftime(fetched_at, '%Y-%m-%d %H:%M:%S.%f')) AS h FROM ok
)
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS id, location, fetched_at, CAST(NULL AS TIMESTAMPTZ) AS processed_at, payload
FROM h WHERE substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) NOT IN (SELECT id FROM raw_weather)
