-- Raw rows cleaned but unmarked, or marked with no clean row.
WITH r AS (SELECT DISTINCT id, location, processed_at FROM raw_weather),
c AS (SELECT raw_id, count(*) AS n FROM clean_weather GROUP BY raw_id),
j AS (SELECT r.id, r.location, r.processed_at, coalesce(c.n, 0) AS clean_rows FROM r LEFT JOIN c ON c.raw_id = r.id)
SELECT id, location, processed_at,
       CASE WHEN processed_at IS NULL THEN 'unmarked' ELSE 'no_clean_row' END AS issue, clean_rows
FROM j WHERE (processed_at IS NULL AND clean_rows > 0) OR (processed_at IS NOT NULL AND clean_rows = 0)
