-- requires: trip_duration_table
SELECT ride_id, started_at, ended_at, duration, duration BETWEEN 0 AND 24 AS valid
FROM trip_duration_table
