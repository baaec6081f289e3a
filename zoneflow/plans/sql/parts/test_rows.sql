-- requires: feature_table
SELECT * FROM feature_table WHERE time >= TIMESTAMP '2023-10-01 00:00:00'
