-- requires: clean_trip_table
SELECT start_station_id, started_at_full, CAST(count(*) AS BIGINT) AS station_demand
FROM clean_trip_table GROUP BY ALL
