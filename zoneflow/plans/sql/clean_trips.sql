-- requires: clean_trip_table
SELECT * FROM clean_trip_table
