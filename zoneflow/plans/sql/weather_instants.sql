SELECT dt, make_timestamp(dt * 1000000) AS time, weather_main FROM weather_obs
