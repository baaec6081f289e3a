-- requires: labelled_panel
SELECT zone_id, time, label - lag(label, 1) OVER (PARTITION BY zone_id ORDER BY time) AS delta_1h
FROM labelled_panel
