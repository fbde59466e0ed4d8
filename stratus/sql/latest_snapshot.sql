-- Each location's latest snapshot: window_end, then aggregated_at, then smallest id.
SELECT id, location, window_start, window_end, avg_temp_f, aggregated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY window_end DESC, aggregated_at DESC, id) AS rn
  FROM weather_3day_agg
) WHERE rn = 1
