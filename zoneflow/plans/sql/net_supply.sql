-- requires: labelled_panel
SELECT zone_id, time, net_supply FROM labelled_panel
