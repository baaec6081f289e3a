-- requires: grid_station_table
SELECT zone_id, avg(station_lat) AS zone_lat, avg(station_lng) AS zone_lng
FROM grid_station_table GROUP BY zone_id
