-- Size and age of the processing queue per location.
WITH queue AS (
  SELECT DISTINCT id, location, fetched_at FROM raw_weather r
  WHERE r.processed_at IS NULL AND NOT EXISTS (SELECT 1 FROM clean_weather c WHERE c.raw_id = r.id)
  AND NOT EXISTS (SELECT 1 FROM raw_weather m WHERE m.id = r.id AND m.processed_at IS NOT NULL)
)
SELECT location, count(*) AS pending, min(fetched_at) AS oldest_fetched_at, max(fetched_at) AS newest_fetched_at
FROM queue GROUP BY location
