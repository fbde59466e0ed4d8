-- Condition texts folded to lower case with white-space runs collapsed.
WITH f AS (
  SELECT location, condition, trim(regexp_replace(lower(condition), '[\s\p{Z}]+', ' ', 'g')) AS folded
  FROM clean_weather
)
SELECT folded, count(*) AS readings, count(DISTINCT condition) AS spellings, count(DISTINCT location) AS locations
FROM f GROUP BY folded
