-- One whole observation per dt, with its instant as UTC wall clock. The kept
-- row has the smallest weather_id; ties go to the smallest row in column
-- order with NULLs first.
SELECT * EXCLUDE (rn), make_timestamp(dt * 1000000) AS time
FROM (
  SELECT *, row_number() OVER (PARTITION BY dt ORDER BY weather_id, dt_iso NULLS FIRST, timezone NULLS FIRST, city_name NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST, temp NULLS FIRST, visibility NULLS FIRST, dew_point NULLS FIRST, feels_like NULLS FIRST, temp_min NULLS FIRST, temp_max NULLS FIRST, pressure NULLS FIRST, sea_level NULLS FIRST, grnd_level NULLS FIRST, humidity NULLS FIRST, wind_speed NULLS FIRST, wind_deg NULLS FIRST, wind_gust NULLS FIRST, rain_1h NULLS FIRST, rain_3h NULLS FIRST, snow_1h NULLS FIRST, snow_3h NULLS FIRST, clouds_all NULLS FIRST, weather_main NULLS FIRST, weather_description NULLS FIRST, weather_icon NULLS FIRST) AS rn
  FROM weather_obs
)
WHERE rn = 1
