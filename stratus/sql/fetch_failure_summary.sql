-- Failed attempts per location and status.
SELECT location, status, count(*) AS attempts, min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM fetch_responses WHERE NOT coalesce(status BETWEEN 200 AND 299, false)
GROUP BY location, status
