-- requires: zone_supply_counts
SELECT * FROM zone_supply_counts
