-- requires: labelled_panel
WITH f AS (
  SELECT time, label, zone_id, zone_lat, zone_lng,
         CAST(hour(time) AS INTEGER) AS hour,
         CAST(isodow(time) - 1 AS INTEGER) AS day_of_week,
         CAST(month(time) AS INTEGER) AS month,
         CASE WHEN isodow(time) - 1 >= 5 THEN 1 ELSE 0 END AS is_weekend,
         lag(label, 1) OVER w AS lag_1,
         lag(label, 24) OVER w AS lag_24,
         lag(label, 168) OVER w AS lag_168,
         avg(label) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_3h_mean,
         max(label) OVER (w ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS rolling_24h_max,
         label - lag(label, 1) OVER w AS delta_1h
  FROM labelled_panel
  WINDOW w AS (PARTITION BY zone_id ORDER BY time)
)
SELECT * FROM f
WHERE lag_1 IS NOT NULL AND lag_24 IS NOT NULL AND lag_168 IS NOT NULL
  AND rolling_3h_mean IS NOT NULL AND rolling_24h_max IS NOT NULL AND delta_1h IS NOT NULL
