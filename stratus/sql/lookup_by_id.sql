-- For each raw_id in the clean table, how many stored raw rows hold it.
SELECT k.raw_id, (SELECT count(*) FROM raw_weather r WHERE r.id = k.raw_id) AS matches
FROM (SELECT DISTINCT raw_id FROM clean_weather) k
