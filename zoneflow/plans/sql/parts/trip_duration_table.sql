-- requires: trip_records
SELECT *, (epoch(ended_at) - epoch(started_at)) / 3600.0 AS duration
FROM trip_records
