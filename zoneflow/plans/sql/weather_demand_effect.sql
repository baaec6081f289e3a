-- requires: clean_trip_table
WITH hours AS (
  SELECT make_timestamp(dt * 1000000) AS time, min(weather_id) AS weather_id FROM weather_obs GROUP BY dt
), levels AS (
  SELECT time, weather_id, (SELECT count(*) FROM clean_trip_table t WHERE t.started_at_full = h.time) AS trips
  FROM hours h
  WHERE time BETWEEN (SELECT min(started_at_full) FROM clean_trip_table) AND (SELECT max(started_at_full) FROM clean_trip_table)
), expected AS (
  SELECT *, avg(trips) OVER (PARTITION BY month(time), hour(time), isodow(time) >= 6) AS usual FROM levels
)
SELECT weather_id, count(*) AS hours, CAST(sum(trips) AS BIGINT) AS trips, sum(usual) AS expected_trips,
       sum(trips) / nullif(sum(usual), 0) AS ratio
FROM expected GROUP BY weather_id
