-- requires: request_instants, panel_table
WITH views AS (
  SELECT time, count(*) AS zones, min(supply - demand) AS min_net_supply, max(supply - demand) AS max_net_supply,
         any_value(weather_main) AS weather_main, any_value(weather_description) AS weather_description, any_value(temp) AS temp,
         any_value(feels_like) AS feels_like, any_value(humidity) AS humidity, any_value(wind_speed) AS wind_speed,
         any_value(wind_deg) AS wind_deg, any_value(visibility) AS visibility
  FROM panel_table GROUP BY time
)
SELECT l.lookup_id, r.instant AS time, coalesce(v.zones, 0) AS zones, v.* EXCLUDE (time, zones)
FROM lookups l LEFT JOIN request_instants r USING (lookup_id) LEFT JOIN views v ON v.time = r.instant
