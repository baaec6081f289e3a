-- requires: grid_station_table, zone_centre_table
SELECT station_id, grid_zone_id, assigned_zone_id, distance FROM (
  SELECT s.station_id, s.zone_id AS grid_zone_id, z.zone_id AS assigned_zone_id,
         sqrt(pow(s.station_lat - z.zone_lat, 2) + pow(s.station_lng - z.zone_lng, 2)) AS distance,
         row_number() OVER (PARTITION BY s.station_id
                            ORDER BY sqrt(pow(s.station_lat - z.zone_lat, 2) + pow(s.station_lng - z.zone_lng, 2)), z.zone_id) AS rn
  FROM grid_station_table s CROSS JOIN zone_centre_table z
) WHERE rn = 1
