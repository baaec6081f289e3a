-- requires: zone_demand_counts, zone_supply_counts
SELECT coalesce(d.zone_id, s.zone_id) AS zone_id, coalesce(d.time, s.time) AS time,
       CAST(coalesce(d.demand, 0) AS BIGINT) AS demand, CAST(coalesce(s.supply, 0) AS BIGINT) AS supply
FROM zone_demand_counts d FULL OUTER JOIN zone_supply_counts s ON d.zone_id = s.zone_id AND d.time = s.time
