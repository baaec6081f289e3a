-- requires: trip_duration_table
SELECT ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id,
       end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual,
       duration, date_trunc('hour', started_at) AS started_at_full, date_trunc('hour', ended_at) AS ended_at_full
FROM trip_duration_table
WHERE duration BETWEEN 0 AND 24
