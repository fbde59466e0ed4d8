-- One clean row per raw_id: earliest processed_at, then smallest id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY raw_id ORDER BY processed_at, id) AS rn FROM clean_weather
) WHERE rn = 1
