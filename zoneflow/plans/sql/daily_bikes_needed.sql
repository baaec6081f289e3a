-- requires: zone_demand_counts, zone_supply_counts
WITH hours AS (
  SELECT zone_id, time, coalesce(demand, 0) AS demand, coalesce(supply, 0) AS supply,
         CAST(timezone('America/New_York', timezone('UTC', time)) AS DATE) AS day
  FROM zone_demand_counts FULL JOIN zone_supply_counts USING (zone_id, time)
), balances AS (
  SELECT *, sum(supply - demand) OVER (PARTITION BY zone_id, day ORDER BY time) AS balance FROM hours
)
SELECT zone_id, day, CAST(sum(demand) AS BIGINT) AS departures, CAST(sum(supply) AS BIGINT) AS arrivals,
       CAST(greatest(0, -min(balance)) AS BIGINT) AS bikes_needed, CAST(greatest(0, max(balance)) AS BIGINT) AS docks_needed
FROM balances GROUP BY zone_id, day
