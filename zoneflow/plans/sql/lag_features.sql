-- requires: labelled_panel
SELECT zone_id, time, label,
       lag(label, 1) OVER w AS lag_1, lag(label, 24) OVER w AS lag_24, lag(label, 168) OVER w AS lag_168
FROM labelled_panel
WINDOW w AS (PARTITION BY zone_id ORDER BY time)
