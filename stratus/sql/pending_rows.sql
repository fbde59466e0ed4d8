-- Unmarked raw rows that no clean row refers to.
SELECT DISTINCT * FROM raw_weather r
WHERE r.processed_at IS NULL AND NOT EXISTS (SELECT 1 FROM clean_weather c WHERE c.raw_id = r.id)
  AND NOT EXISTS (SELECT 1 FROM raw_weather m WHERE m.id = r.id AND m.processed_at IS NOT NULL)
