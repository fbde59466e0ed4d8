-- Three-day means at 2025-12-01 00:00 UTC labelled with the window bounds.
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
)
SELECT location, TIMESTAMPTZ '2025-11-28 00:00:00+00' AS window_start, TIMESTAMPTZ '2025-12-01 00:00:00+00' AS window_end,
       avg(hourly_avg) AS avg_temp_f
FROM hourly GROUP BY location
