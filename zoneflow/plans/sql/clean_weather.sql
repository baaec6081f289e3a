-- requires: clean_weather_table
SELECT * FROM clean_weather_table
