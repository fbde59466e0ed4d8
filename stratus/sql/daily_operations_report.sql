-- Per calendar day: polls, failed polls, raw rows stored, cleaned and pending,
-- listed locations without a raw row, and snapshots.
WITH active AS (
  SELECT CAST(fetched_at AS DATE) AS day FROM fetch_responses UNION ALL
  SELECT CAST(fetched_at AS DATE) FROM raw_weather UNION ALL
  SELECT CAST(timezone('UTC', window_end) AS DATE) FROM weather_3day_agg
), days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM active)
SELECT day,
  (SELECT count(*) FROM fetch_responses WHERE CAST(fetched_at AS DATE) = day) AS polls,
  (SELECT count(*) FROM fetch_responses WHERE CAST(fetched_at AS DATE) = day AND (status IS NULL OR status NOT BETWEEN 200 AND 299)) AS failed_polls,
  (SELECT count(DISTINCT id) FROM raw_weather WHERE CAST(fetched_at AS DATE) = day) AS stored,
  (SELECT count(DISTINCT id) FROM raw_weather WHERE CAST(fetched_at AS DATE) = day AND id IN (SELECT raw_id FROM clean_weather WHERE raw_id IS NOT NULL)) AS cleaned,
  (SELECT count(DISTINCT id) FROM raw_weather WHERE CAST(fetched_at AS DATE) = day AND processed_at IS NULL AND id NOT IN (SELECT raw_id FROM clean_weather WHERE raw_id IS NOT NULL)) AS pending,
  (SELECT count(DISTINCT location) FROM locations) - (SELECT count(DISTINCT location) FROM raw_weather WHERE CAST(fetched_at AS DATE) = day AND location IN (SELECT location FROM locations)) AS silent_locations,
  (SELECT count(*) FROM weather_3day_agg WHERE CAST(timezone('UTC', window_end) AS DATE) = day) AS snapshots
FROM days
