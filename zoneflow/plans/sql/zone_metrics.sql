-- requires: zone_centre_table, panel_table
SELECT z.zone_id, z.zone_lat, z.zone_lng, p.demand, p.supply
FROM zone_centre_table z
LEFT JOIN (SELECT * FROM panel_table WHERE time = TIMESTAMP '2023-07-14 12:00:00') p ON p.zone_id = z.zone_id
