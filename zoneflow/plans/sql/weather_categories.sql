-- requires: panel_table
SELECT weather_main, CAST(count(DISTINCT time) AS BIGINT) AS hours FROM panel_table GROUP BY weather_main
