-- requires: clean_trip_table
SELECT end_station_id, ended_at_full, CAST(count(*) AS BIGINT) AS station_supply
FROM clean_trip_table GROUP BY ALL
