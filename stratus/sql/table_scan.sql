-- Every stored raw row, repeats kept.
SELECT id, location, fetched_at, processed_at, payload FROM raw_weather
