-- Lineage columns of each raw row, stamped with the run time.
SELECT DISTINCT id AS raw_id, location, fetched_at, TIMESTAMPTZ '2025-12-01 00:00:00+00' AS processed_at FROM raw_weather
