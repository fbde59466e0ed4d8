-- Failed attempts with the value of every key= parameter masked.
SELECT location, fetched_at, status, regexp_replace(error, 'key=[^&''"\s]*', 'key=***', 'g') AS error
FROM fetch_responses WHERE NOT coalesce(status BETWEEN 200 AND 299, false)
