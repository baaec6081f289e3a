-- requires: zone_centre_table, clean_weather_table
SELECT z.zone_id, z.zone_lat, z.zone_lng, w.time
FROM clean_weather_table w CROSS JOIN zone_centre_table z
