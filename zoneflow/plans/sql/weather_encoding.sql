WITH d AS (SELECT DISTINCT weather_main FROM weather_obs)
SELECT weather_main, CAST(dense_rank() OVER (ORDER BY weather_main) - 1 AS INTEGER) AS weather_main_index
FROM d WHERE weather_main IS NOT NULL
UNION ALL
SELECT weather_main, CAST(NULL AS INTEGER) FROM d WHERE weather_main IS NULL
