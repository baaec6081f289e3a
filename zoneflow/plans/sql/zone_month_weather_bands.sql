-- requires: labelled_panel
WITH s AS (
  SELECT time, weather_main FROM labelled_panel
  WHERE zone_id = 203 AND time >= TIMESTAMP '2023-08-01 00:00:00' AND time < TIMESTAMP '2023-09-01 00:00:00'
), m AS (
  SELECT time, weather_main,
         CASE WHEN lag(time) OVER w IS NULL OR weather_main IS NULL OR lag(weather_main) OVER w IS NULL
                   OR weather_main <> lag(weather_main) OVER w THEN 1 ELSE 0 END AS start
  FROM s WINDOW w AS (ORDER BY time)
), r AS (
  SELECT *, sum(start) OVER (ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM m
), g AS (
  SELECT any_value(weather_main) AS weather_main, min(time) AS start_time, max(time) + INTERVAL 1 HOUR AS end_time,
         CAST(count(*) AS BIGINT) AS hours
  FROM r GROUP BY run
)
SELECT weather_main, start_time, end_time,
       CASE weather_main WHEN 'Rain' THEN 'dodgerblue' WHEN 'Drizzle' THEN 'lightskyblue'
            WHEN 'Thunderstorm' THEN 'darkblue' WHEN 'Clear' THEN 'gold' WHEN 'Clouds' THEN 'lightgrey'
            WHEN 'Mist' THEN 'gainsboro' WHEN 'Haze' THEN 'beige' WHEN 'Snow' THEN 'aliceblue'
            WHEN 'Smoke' THEN 'silver' WHEN 'Fog' THEN 'lavender' ELSE 'white' END AS color,
       hours
FROM g
