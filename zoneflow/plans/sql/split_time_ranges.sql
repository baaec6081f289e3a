-- requires: feature_table
SELECT CASE WHEN time < TIMESTAMP '2023-10-01 00:00:00' THEN 'train' ELSE 'test' END AS split,
       min(time) AS first_time, max(time) AS last_time, CAST(count(*) AS BIGINT) AS rows
FROM feature_table GROUP BY 1
