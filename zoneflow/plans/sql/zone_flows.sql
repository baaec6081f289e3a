-- requires: clean_trip_table, grid_station_table
SELECT s.zone_id AS start_zone_id, e.zone_id AS end_zone_id,
       CAST(date_trunc('month', timezone('America/New_York', timezone('UTC', t.started_at))) AS DATE) AS month,
       count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY s.zone_id, month) AS share, avg(t.duration) AS mean_duration
FROM clean_trip_table t
JOIN grid_station_table s ON t.start_station_id = s.station_id
JOIN grid_station_table e ON t.end_station_id = e.station_id
GROUP BY s.zone_id, e.zone_id, month
