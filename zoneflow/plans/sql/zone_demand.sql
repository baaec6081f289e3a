-- requires: zone_demand_counts
SELECT * FROM zone_demand_counts
