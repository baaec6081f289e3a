-- requires: trip_duration_table, grid_station_table, panel_table
WITH ends AS (
  SELECT 'start' AS side, start_station_id AS id, date_trunc('hour', started_at) AS hour, duration FROM trip_duration_table
  UNION ALL SELECT 'end', end_station_id, date_trunc('hour', ended_at), duration FROM trip_duration_table
), outcomes AS (
  SELECT side, CASE WHEN duration IS NULL OR duration NOT BETWEEN 0 AND 24 THEN 'duration'
                    WHEN id IS NULL THEN 'no_station'
                    WHEN id NOT IN (SELECT station_id FROM grid_station_table) THEN 'unknown_station'
                    WHEN hour NOT IN (SELECT time FROM panel_table) THEN 'no_weather'
                    ELSE 'counted' END AS outcome
  FROM ends
), pairs AS (
  SELECT * FROM (VALUES ('start'), ('end')) AS s(side),
                (VALUES ('malformed'), ('duration'), ('no_station'), ('unknown_station'), ('no_weather'), ('counted')) AS o(outcome)
)
SELECT side, outcome, CAST(CASE WHEN outcome = 'malformed' THEN (SELECT count(*) FROM rides) - (SELECT count(*) FROM trip_duration_table)
                                ELSE (SELECT count(*) FROM outcomes o WHERE o.side = p.side AND o.outcome = p.outcome) END AS BIGINT) AS row_count
FROM pairs p
