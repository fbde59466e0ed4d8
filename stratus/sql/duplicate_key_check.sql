-- Ids stored more than once, and null ids, per table.
WITH ids AS (
  SELECT 'raw_weather' AS table_name, id FROM raw_weather
  UNION ALL SELECT 'clean_weather', id FROM clean_weather
  UNION ALL SELECT 'weather_3day_agg', id FROM weather_3day_agg
)
SELECT table_name, id, count(*) AS copies FROM ids GROUP BY table_name, id
HAVING count(*) > 1 OR id IS NULL
