SELECT dt, make_timestamp(dt * 1000000) AS true_time,
       timezone('America/New_York', to_timestamp(dt)) AS legacy_time
FROM (SELECT DISTINCT dt FROM weather_obs)
