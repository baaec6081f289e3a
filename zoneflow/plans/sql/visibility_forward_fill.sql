-- requires: hourly_weather
SELECT time, visibility AS visibility_raw,
       last_value(visibility IGNORE NULLS) OVER (ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visibility_filled
FROM hourly_weather
