-- New snapshots at 2025-12-01 00:00 UTC for locations not stored at that end.
WITH obs AS (
  SELECT *, CASE WHEN regexp_full_match(last_updated, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
         THEN try_strptime(substr(last_updated, 1, 11) || lpad(split_part(substr(last_updated, 12), ':', 1), 2, '0')
                           || ':' || split_part(substr(last_updated, 12), ':', 2) || ':'
                           || coalesce(nullif(split_part(substr(last_updated, 12), ':', 3), ''), '00'),
                           '%Y-%m-%d %H:%M:%S')
    END AS observed_at
  FROM clean_weather
), hourly AS (
  SELECT location, date_trunc('hour', observed_at) AS hour, avg(temp_f) AS hourly_avg
  FROM obs WHERE observed_at >= TIMESTAMP '2025-11-28 00:00:00' GROUP BY ALL
), means AS (
  SELECT location, avg(hourly_avg) AS avg_temp_f FROM hourly GROUP BY location
), hashed AS (
  SELECT *, md5('agg:' || location || ':2025-12-01 00:00:00.000000') AS h FROM means
  WHERE location NOT IN (SELECT location FROM weather_3day_agg WHERE window_end = TIMESTAMPTZ '2025-12-01 00:00:00+00')
)
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS id,
       location, TIMESTAMPTZ '2025-11-28 00:00:00+00' AS window_start, TIMESTAMPTZ '2025-12-01 00:00:00+00' AS window_end,
       avg_temp_f, TIMESTAMPTZ '2025-12-01 00:00:00+00' AS aggregated_at
FROM hashed
