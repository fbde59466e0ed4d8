-- Each key with its integer value and canonical integer text.
WITH keys AS (
  SELECT DISTINCT location,
         CASE WHEN regexp_full_match(location, '[0-9]+') THEN TRY_CAST(location AS BIGINT) END AS location_code
  FROM locations
)
SELECT location, location_code, CAST(location_code AS VARCHAR) AS location_text FROM keys
