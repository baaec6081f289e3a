-- requires: labelled_panel
SELECT zone_id, time,
       avg(label) OVER (PARTITION BY zone_id ORDER BY time ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_3h_mean
FROM labelled_panel
