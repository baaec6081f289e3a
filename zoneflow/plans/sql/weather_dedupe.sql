-- requires: hourly_weather
SELECT * EXCLUDE (time) FROM hourly_weather
