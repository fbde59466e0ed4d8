-- For every UTC midnight whose preceding three days hold readings, the mean
-- of hourly means over [midnight - 3 days, midnight), per location.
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
  FROM obs WHERE observed_at IS NOT NULL GROUP BY ALL
), ends AS (
  SELECT unnest(generate_series(min(date_trunc('day', hour)) + INTERVAL 1 DAY,
                                max(date_trunc('day', hour)) + INTERVAL 3 DAY, INTERVAL 1 DAY)) AS window_end
  FROM hourly
)
SELECT h.location, e.window_end - INTERVAL 3 DAY AS window_start, e.window_end, avg(h.hourly_avg) AS avg_temp_f
FROM ends e JOIN hourly h ON h.hour >= e.window_end - INTERVAL 3 DAY AND h.hour < e.window_end
GROUP BY h.location, e.window_end
