-- requires: labelled_panel
SELECT zone_id, time,
       max(label) OVER (PARTITION BY zone_id ORDER BY time ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS rolling_24h_max
FROM labelled_panel
