-- requires: feature_table
SELECT zone_id, time, label,
       [CAST(zone_id AS DOUBLE), zone_lat, zone_lng, CAST(hour AS DOUBLE), CAST(day_of_week AS DOUBLE),
        CAST(month AS DOUBLE), CAST(is_weekend AS DOUBLE), CAST(lag_1 AS DOUBLE), CAST(lag_24 AS DOUBLE),
        CAST(lag_168 AS DOUBLE), rolling_3h_mean, CAST(rolling_24h_max AS DOUBLE), CAST(delta_1h AS DOUBLE)] AS features
FROM feature_table
