-- requires: trip_records, clean_trip_table, grid_station_table, zone_centre_table, panel_table
SELECT 'raw_trips' AS stage, CAST(count(*) AS BIGINT) AS row_count FROM trip_records
UNION ALL SELECT 'clean_trips', CAST(count(*) AS BIGINT) FROM clean_trip_table
UNION ALL SELECT 'clean_weather', CAST(count(DISTINCT dt) AS BIGINT) FROM weather_obs
UNION ALL SELECT 'stations', CAST(count(*) AS BIGINT) FROM grid_station_table
UNION ALL SELECT 'zones', CAST(count(*) AS BIGINT) FROM zone_centre_table
UNION ALL SELECT 'zone_time_grid', CAST((SELECT count(*) FROM zone_centre_table) * (SELECT count(DISTINCT dt) FROM weather_obs) AS BIGINT)
UNION ALL SELECT 'panel', CAST(count(*) AS BIGINT) FROM panel_table
