-- requires: clean_trip_table
SELECT * FROM (
  SELECT 'start' AS side, start_station_id AS station_id, start_station_name AS station_name,
         start_lat AS station_lat, start_lng AS station_lng
  FROM clean_trip_table
  UNION ALL
  SELECT 'end', end_station_id, end_station_name, end_lat, end_lng
  FROM clean_trip_table
)
WHERE station_id IS NOT NULL AND station_name IS NOT NULL AND station_lat IS NOT NULL AND station_lng IS NOT NULL
