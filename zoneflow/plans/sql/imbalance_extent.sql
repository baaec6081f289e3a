-- requires: labelled_panel
SELECT time, min(net_supply) AS min_net_supply, max(net_supply) AS max_net_supply
FROM labelled_panel GROUP BY time
