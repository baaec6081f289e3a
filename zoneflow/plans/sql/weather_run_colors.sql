-- requires: panel_table
WITH m AS (
  SELECT zone_id, time, weather_main,
         CASE WHEN lag(time) OVER w IS NULL OR weather_main IS NULL OR lag(weather_main) OVER w IS NULL
                   OR weather_main <> lag(weather_main) OVER w THEN 1 ELSE 0 END AS start
  FROM panel_table WINDOW w AS (PARTITION BY zone_id ORDER BY time)
), r AS (
  SELECT *, sum(start) OVER (PARTITION BY zone_id ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM m
), g AS (
  SELECT zone_id, any_value(weather_main) AS weather_main, min(time) AS start_time,
         max(time) + INTERVAL 1 HOUR AS end_time
  FROM r GROUP BY zone_id, run
)
SELECT zone_id, weather_main, start_time, end_time,
       CASE weather_main WHEN 'Rain' THEN 'dodgerblue' WHEN 'Drizzle' THEN 'lightskyblue'
            WHEN 'Thunderstorm' THEN 'darkblue' WHEN 'Clear' THEN 'gold' WHEN 'Clouds' THEN 'lightgrey'
            WHEN 'Mist' THEN 'gainsboro' WHEN 'Haze' THEN 'beige' WHEN 'Snow' THEN 'aliceblue'
            WHEN 'Smoke' THEN 'silver' WHEN 'Fog' THEN 'lavender' ELSE 'white' END AS color
FROM g
