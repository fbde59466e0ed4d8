-- Rolling history counting, for each midnight, only readings cleaned by then.
WITH obs AS (
  SELECT *, CASE WHEN regexp_full_match(last_updated, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
         THEN try_strptime(substr(last_updated, 1, 11) || lpad(split_part(substr(last_updated, 12), ':', 1), 2, '0')
                           || ':' || split_part(substr(last_updated, 12), ':', 2) || ':'
                           || coalesce(nullif(split_part(substr(last_updated, 12), ':', 3), ''), '00'),
                           '%Y-%m-%d %H:%M:%S')
    END AS observed_at
  FROM clean_weather
), ends AS (
  SELECT unnest(generate_series(min(date_trunc('day', observed_at)) + INTERVAL 1 DAY,
                                max(date_trunc('day', observed_at)) + INTERVAL 3 DAY, INTERVAL 1 DAY)) AS window_end
  FROM obs
), hourly AS (
  SELECT o.location, e.window_end, date_trunc('hour', o.observed_at) AS hour, avg(o.temp_f) AS hourly_avg
  FROM ends e JOIN obs o
    ON o.observed_at >= e.window_end - INTERVAL 3 DAY AND o.observed_at < e.window_end
   AND timezone('UTC', o.processed_at) <= e.window_end
  GROUP BY ALL
)
SELECT location, window_end - INTERVAL 3 DAY AS window_start, window_end, avg(hourly_avg) AS avg_temp_f
FROM hourly GROUP BY location, window_end
