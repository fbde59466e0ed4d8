-- Each key once, as exact text.
SELECT DISTINCT location FROM locations
