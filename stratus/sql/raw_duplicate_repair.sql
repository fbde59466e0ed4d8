-- Each raw id once; differing copies resolved by marker, then payload.
SELECT id, location, fetched_at, processed_at, payload FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY processed_at IS NULL, processed_at, payload, location, fetched_at) AS rn
  FROM raw_weather
) WHERE rn = 1
