-- requires: grid_station_table, panel_table
SELECT s.station_id, s.zone_id, p.demand, p.supply
FROM grid_station_table s
LEFT JOIN (SELECT * FROM panel_table WHERE time = TIMESTAMP '2023-07-14 12:00:00') p ON p.zone_id = s.zone_id
