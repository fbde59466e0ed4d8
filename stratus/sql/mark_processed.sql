-- Each raw row with its own marker, else the earliest clean time for it.
SELECT r.id, r.location, r.fetched_at,
       coalesce(r.processed_at, (SELECT min(c.processed_at) FROM clean_weather c WHERE c.raw_id = r.id)) AS processed_at
FROM (SELECT DISTINCT id, location, fetched_at, processed_at FROM raw_weather) r
