-- requires: clean_trip_table, grid_station_table
SELECT s.zone_id, t.started_at_full AS time, CAST(count(*) AS BIGINT) AS demand
FROM clean_trip_table t JOIN grid_station_table s ON t.start_station_id = s.station_id
GROUP BY ALL
