-- Listed keys with no reading at or after 2025-11-28 00:00.
WITH obs AS (
  SELECT *, CASE WHEN regexp_full_match(last_updated, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
         THEN try_strptime(substr(last_updated, 1, 11) || lpad(split_part(substr(last_updated, 12), ':', 1), 2, '0')
                           || ':' || split_part(substr(last_updated, 12), ':', 2) || ':'
                           || coalesce(nullif(split_part(substr(last_updated, 12), ':', 3), ''), '00'),
                           '%Y-%m-%d %H:%M:%S')
    END AS observed_at
  FROM clean_weather
)
SELECT k.location, (SELECT max(o.observed_at) FROM obs o WHERE o.location = k.location) AS last_observed_at
FROM (SELECT DISTINCT location FROM locations) k
WHERE NOT EXISTS (SELECT 1 FROM obs o WHERE o.location = k.location AND o.observed_at >= TIMESTAMP '2025-11-28 00:00:00')
