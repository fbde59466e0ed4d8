-- The four-field summary of each clean reading.
SELECT last_updated, temp_c, temp_f, condition FROM clean_weather
