-- requires: grid_station_table
SELECT station_id, station_name, station_lat, station_lng, zone_id FROM grid_station_table
