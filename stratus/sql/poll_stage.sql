-- New raw rows of a run that asks every listed key once, with the latest captured
-- response of each key as the answer.
WITH answers AS (
  SELECT location, status, payload, row_number() OVER (
    PARTITION BY location ORDER BY fetched_at DESC, status DESC NULLS LAST, payload NULLS LAST) AS place
  FROM fetch_responses WHERE location IN (SELECT location FROM locations)
),
rows AS (SELECT location, payload, md5('raw:' || location || ':2025-12-01 00:00:00.000000') AS h FROM answers
         WHERE place = 1 AND status BETWEEN 200 AND 299 AND payload IS NOT NULL)
SELECT * FROM (
  SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21) AS id,
         location, TIMESTAMP '2025-12-01' AS fetched_at, CAST(NULL AS TIMESTAMPTZ) AS processed_at, payload FROM rows
) WHERE id NOT IN (SELECT id FROM raw_weather)
