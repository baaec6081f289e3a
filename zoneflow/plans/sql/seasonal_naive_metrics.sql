-- requires: test_rows
WITH e AS (
  SELECT CAST(label AS DOUBLE) AS y, CAST(label AS DOUBLE) - CAST(lag_24 AS DOUBLE) AS err FROM test_rows
), s AS (
  SELECT count(*) AS n, sum(err * err) AS sse, avg(abs(err)) AS mae, var_pop(y) * count(*) AS sst,
         median(abs(err)) AS median_ae
  FROM e
)
SELECT sqrt(sse / n) AS rmse, mae,
       CASE WHEN sst > 0 THEN 1 - sse / sst WHEN sse = 0 THEN 1.0 ELSE 0.0 END AS r2,
       CAST(median_ae AS DOUBLE) AS median_ae
FROM s
