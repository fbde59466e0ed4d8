-- Every poll attempt with whether its status is 2xx.
SELECT location, fetched_at, status, coalesce(status BETWEEN 200 AND 299, false) AS passed FROM fetch_responses
