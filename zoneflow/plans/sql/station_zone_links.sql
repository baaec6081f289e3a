-- requires: grid_station_table, zone_centre_table
SELECT s.station_id, s.zone_id, s.station_lat, s.station_lng, z.zone_lat, z.zone_lng
FROM grid_station_table s JOIN zone_centre_table z ON s.zone_id = z.zone_id
