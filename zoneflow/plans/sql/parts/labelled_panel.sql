-- requires: panel_table
SELECT *,
       CAST(demand - supply AS BIGINT) AS label,
       CAST(supply - demand AS BIGINT) AS net_supply
FROM panel_table
