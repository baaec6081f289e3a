-- requires: feature_table
SELECT zone_id, time, CASE WHEN time < TIMESTAMP '2023-10-01 00:00:00' THEN 'train' ELSE 'test' END AS split
FROM feature_table
