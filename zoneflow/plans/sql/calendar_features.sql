-- requires: panel_table
SELECT zone_id, time, CAST(hour(time) AS INTEGER) AS hour, CAST(isodow(time) - 1 AS INTEGER) AS day_of_week,
       CAST(month(time) AS INTEGER) AS month, CASE WHEN isodow(time) - 1 >= 5 THEN 1 ELSE 0 END AS is_weekend
FROM panel_table
