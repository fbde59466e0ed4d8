-- Daily temperatures, strongest gust and most frequent condition per location.
WITH obs AS (
  SELECT *, CASE WHEN regexp_full_match(last_updated, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
         THEN try_strptime(substr(last_updated, 1, 11) || lpad(split_part(substr(last_updated, 12), ':', 1), 2, '0')
                           || ':' || split_part(substr(last_updated, 12), ':', 2) || ':'
                           || coalesce(nullif(split_part(substr(last_updated, 12), ':', 3), ''), '00'),
                           '%Y-%m-%d %H:%M:%S')
    END AS observed_at
  FROM clean_weather
),
seen AS (
  SELECT *, CAST(observed_at AS DATE) AS day, trim(regexp_replace(lower(condition), '[\s\p{Z}\x{85}\x{0B}]+', ' ', 'g')) AS folded
  FROM obs WHERE observed_at IS NOT NULL
),
hourly AS (SELECT location, day, avg(temp_f) AS mean FROM seen GROUP BY location, day, date_trunc('hour', observed_at)),
texts AS (SELECT location, day, folded, row_number() OVER (PARTITION BY location, day ORDER BY count(*) DESC, folded) AS place FROM seen GROUP BY location, day, folded)
SELECT s.location, s.day, count(*) AS readings, min(temp_f) AS low_temp_f, max(temp_f) AS high_temp_f,
       (SELECT avg(mean) FROM hourly h WHERE h.location = s.location AND h.day = s.day) AS avg_temp_f,
       max(gust_mph) AS max_gust_mph,
       (SELECT folded FROM texts t WHERE t.location = s.location AND t.day = s.day AND place = 1) AS condition
FROM seen s GROUP BY s.location, s.day
