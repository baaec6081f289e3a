-- requires: labelled_panel
SELECT zone_id, time, label, demand, supply, weather_main
FROM labelled_panel
WHERE zone_id = 203 AND time >= TIMESTAMP '2023-08-01 00:00:00' AND time < TIMESTAMP '2023-09-01 00:00:00'
