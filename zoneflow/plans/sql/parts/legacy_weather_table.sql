-- Clean weather on the doubly shifted times: the instant dt plus New York's
-- offset at dt, whose UTC wall clock is the New York wall clock of dt.
-- Colliding observations keep the row that hourly_weather would keep.
WITH w AS (
  SELECT *, timezone('America/New_York', to_timestamp(dt)) AS time FROM weather_obs
), d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY time ORDER BY weather_id, dt_iso NULLS FIRST, timezone NULLS FIRST, city_name NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST, temp NULLS FIRST, visibility NULLS FIRST, dew_point NULLS FIRST, feels_like NULLS FIRST, temp_min NULLS FIRST, temp_max NULLS FIRST, pressure NULLS FIRST, sea_level NULLS FIRST, grnd_level NULLS FIRST, humidity NULLS FIRST, wind_speed NULLS FIRST, wind_deg NULLS FIRST, wind_gust NULLS FIRST, rain_1h NULLS FIRST, rain_3h NULLS FIRST, snow_1h NULLS FIRST, snow_3h NULLS FIRST, clouds_all NULLS FIRST, weather_main NULLS FIRST, weather_description NULLS FIRST, weather_icon NULLS FIRST) AS rn FROM w
  ) WHERE rn = 1
)
SELECT time, temp,
       last_value(visibility IGNORE NULLS) OVER (ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visibility,
       feels_like, humidity, wind_speed, wind_deg, wind_gust, rain_1h, snow_1h, clouds_all,
       weather_main, weather_description
FROM d
