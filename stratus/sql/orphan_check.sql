-- Clean rows whose raw_id matches no raw row.
SELECT c.id, c.raw_id, c.location FROM clean_weather c
WHERE NOT EXISTS (SELECT 1 FROM raw_weather r WHERE r.id = c.raw_id)
