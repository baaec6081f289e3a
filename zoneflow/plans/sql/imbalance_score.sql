-- requires: labelled_panel
SELECT zone_id, time, net_supply,
       CASE WHEN net_supply >= 0
            THEN 0.5 + 0.5 * CAST(net_supply AS DOUBLE) / (max(net_supply) OVER (PARTITION BY time) + 5)
            ELSE 0.5 + 0.5 * CAST(net_supply AS DOUBLE) / (5 - min(net_supply) OVER (PARTITION BY time)) END AS score
FROM labelled_panel
