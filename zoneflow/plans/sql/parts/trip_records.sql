-- Non-malformed trip records. Empty text is NULL; times must be strict
-- yyyy-MM-dd HH:mm:ss New York wall clock, read as the first occurrence of a
-- repeated hour and moved forward out of a skipped hour (local + 4 h when
-- that maps back to the same wall clock, else local + 5 h).
WITH t AS (
  SELECT nullif(ride_id, '') AS ride_id, nullif(rideable_type, '') AS rideable_type,
         nullif(started_at, '') AS s_text, nullif(ended_at, '') AS e_text,
         nullif(start_station_name, '') AS start_station_name, nullif(start_station_id, '') AS start_station_id,
         nullif(end_station_name, '') AS end_station_name, nullif(end_station_id, '') AS end_station_id,
         nullif(start_lat, '') AS start_lat, nullif(start_lng, '') AS start_lng,
         nullif(end_lat, '') AS end_lat, nullif(end_lng, '') AS end_lng,
         nullif(member_casual, '') AS member_casual
  FROM rides
), p AS (
  SELECT *,
         CASE WHEN regexp_full_match(s_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(s_text, '%Y-%m-%d %H:%M:%S') END AS s_local,
         CASE WHEN regexp_full_match(e_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(e_text, '%Y-%m-%d %H:%M:%S') END AS e_local
  FROM t
)
SELECT ride_id, rideable_type,
       CASE WHEN timezone('America/New_York', timezone('UTC', s_local + INTERVAL 4 HOUR)) = s_local
            THEN s_local + INTERVAL 4 HOUR ELSE s_local + INTERVAL 5 HOUR END AS started_at,
       CASE WHEN timezone('America/New_York', timezone('UTC', e_local + INTERVAL 4 HOUR)) = e_local
            THEN e_local + INTERVAL 4 HOUR ELSE e_local + INTERVAL 5 HOUR END AS ended_at,
       start_station_name, start_station_id, end_station_name, end_station_id,
       start_lat, start_lng, end_lat, end_lng, member_casual
FROM p
WHERE NOT (s_text IS NOT NULL AND s_local IS NULL)
  AND NOT (e_text IS NOT NULL AND e_local IS NULL)
