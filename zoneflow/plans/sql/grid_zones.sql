-- requires: grid_station_table
SELECT * FROM grid_station_table
