-- What the daily run would have stored at each midnight from 2025-09-04 to
-- 2025-12-01, seeing rows cleaned by then, except pairs already stored.
WITH obs AS (
  SELECT *, CASE WHEN regexp_full_match(last_updated, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
         THEN try_strptime(substr(last_updated, 1, 11) || lpad(split_part(substr(last_updated, 12), ':', 1), 2, '0')
                           || ':' || split_part(substr(last_updated, 12), ':', 2) || ':'
                           || coalesce(nullif(split_part(substr(last_updated, 12), ':', 3), ''), '00'),
                           '%Y-%m-%d %H:%M:%S')
    END AS observed_at
  FROM clean_weather
), ends AS (
  SELECT unnest(generate_series(TIMESTAMP '2025-09-04 00:00:00', TIMESTAMP '2025-12-01 00:00:00', INTERVAL 1 DAY)) AS d
), hourly AS (
  SELECT o.location, e.d, date_trunc('hour', o.observed_at) AS hour, avg(o.temp_f) AS hourly_avg
  FROM ends e JOIN obs o
    ON o.observed_at >= e.d - INTERVAL 3 DAY AND timezone('UTC', o.processed_at) <= e.d
  GROUP BY ALL
), means AS (
  SELECT location, d, avg(hourly_avg) AS avg_temp_f FROM hourly GROUP BY location, d
), fresh AS (
  SELECT *, md5('agg:' || location || ':' || strftime(d, '%Y-%m-%d %H:%M:%S.%f')) AS h FROM means m
  WHERE NOT EXISTS (SELECT 1 FROM weather_3day_agg s WHERE s.location = m.location AND timezone('UTC', s.window_end) = m.d)
)
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS id,
       location, timezone('UTC', d - INTERVAL 3 DAY) AS window_start, timezone('UTC', d) AS window_end,
       avg_temp_f, timezone('UTC', d) AS aggregated_at
FROM fresh
