-- requires: hourly_weather
SELECT time, temp,
       last_value(visibility IGNORE NULLS) OVER (ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visibility,
       feels_like, humidity, wind_speed, wind_deg, wind_gust, rain_1h, snow_1h, clouds_all,
       weather_main, weather_description
FROM hourly_weather
