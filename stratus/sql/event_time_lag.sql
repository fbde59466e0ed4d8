-- Hours by which event times trail poll times, per location.
WITH obs AS (
  SELECT *, CASE WHEN regexp_full_match(last_updated, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
         THEN try_strptime(substr(last_updated, 1, 11) || lpad(split_part(substr(last_updated, 12), ':', 1), 2, '0')
                           || ':' || split_part(substr(last_updated, 12), ':', 2) || ':'
                           || coalesce(nullif(split_part(substr(last_updated, 12), ':', 3), ''), '00'),
                           '%Y-%m-%d %H:%M:%S')
    END AS observed_at
  FROM clean_weather
), lag AS (
  SELECT location, (epoch_us(fetched_at) - epoch_us(observed_at)) / 3600000000.0 AS lag_h
  FROM obs WHERE observed_at IS NOT NULL
)
SELECT location, count(*) AS rows, min(lag_h) AS min_lag_h, avg(lag_h) AS avg_lag_h, max(lag_h) AS max_lag_h
FROM lag GROUP BY location
