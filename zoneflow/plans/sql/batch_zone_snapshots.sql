-- requires: request_instants, panel_table
SELECT r.lookup_id, p.zone_id, p.time, p.demand, p.supply
FROM request_instants r JOIN panel_table p ON p.time = r.instant
