-- requires: zone_centre_table, legacy_weather_table, zone_demand_counts, zone_supply_counts
SELECT z.zone_id, z.zone_lat, z.zone_lng, w.time, w.temp, w.visibility, w.feels_like, w.humidity,
       w.wind_speed, w.wind_deg, w.wind_gust, w.rain_1h, w.snow_1h, w.clouds_all, w.weather_main,
       w.weather_description,
       CAST(coalesce(d.demand, 0) AS BIGINT) AS demand, CAST(coalesce(s.supply, 0) AS BIGINT) AS supply
FROM legacy_weather_table w
CROSS JOIN zone_centre_table z
LEFT JOIN zone_demand_counts d ON d.zone_id = z.zone_id AND d.time = w.time
LEFT JOIN zone_supply_counts s ON s.zone_id = z.zone_id AND s.time = w.time
