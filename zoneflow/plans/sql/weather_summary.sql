-- requires: panel_table
SELECT time, weather_main, weather_description, temp, feels_like, humidity, wind_speed, wind_deg, visibility
FROM (SELECT *, row_number() OVER (PARTITION BY time ORDER BY zone_id) AS rn FROM panel_table)
WHERE rn = 1
