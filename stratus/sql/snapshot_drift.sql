-- Each stored snapshot against its window recomputed over today's rows.
WITH obs AS (
  SELECT *, CASE WHEN regexp_full_match(last_updated, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
         THEN try_strptime(substr(last_updated, 1, 11) || lpad(split_part(substr(last_updated, 12), ':', 1), 2, '0')
                           || ':' || split_part(substr(last_updated, 12), ':', 2) || ':'
                           || coalesce(nullif(split_part(substr(last_updated, 12), ':', 3), ''), '00'),
                           '%Y-%m-%d %H:%M:%S')
    END AS observed_at
  FROM clean_weather
), per_snapshot AS (
  SELECT s.id, date_trunc('hour', o.observed_at) AS hour, avg(o.temp_f) AS hourly_avg
  FROM weather_3day_agg s JOIN obs o
    ON o.location = s.location AND o.observed_at >= timezone('UTC', s.window_end) - INTERVAL 3 DAY
  GROUP BY ALL
), recomputed AS (
  SELECT id, avg(hourly_avg) AS recomputed FROM per_snapshot GROUP BY id
)
SELECT s.id, s.location, s.window_end, s.avg_temp_f AS stored, r.recomputed, r.recomputed - s.avg_temp_f AS drift
FROM weather_3day_agg s LEFT JOIN recomputed r USING (id)
