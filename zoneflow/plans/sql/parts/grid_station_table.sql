-- requires: endpoint_records
WITH c AS (
  SELECT station_id, station_name, station_lat, station_lng, count(*) AS n
  FROM endpoint_records GROUP BY ALL
), b AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY n DESC, station_name, station_lat, station_lng) AS rn
  FROM c
), p AS (
  SELECT station_id, station_name, TRY_CAST(station_lat AS DOUBLE) AS lat, TRY_CAST(station_lng AS DOUBLE) AS lng
  FROM b WHERE rn = 1
)
SELECT station_id, station_name, lat AS station_lat, lng AS station_lng,
       CAST(100 * floor((lat - 40.60::DOUBLE) / 0.05::DOUBLE) + floor((lng + 74.10::DOUBLE) / 0.05::DOUBLE) AS INTEGER) AS zone_id
FROM p
WHERE isfinite(lat) AND isfinite(lng)
