WITH l AS (
  SELECT lookup_id,
         try_strptime(format('{:04d}-{:02d}-{:02d} {:02d}:00:00', pick_year, pick_month, pick_day, pick_hour),
                      '%Y-%m-%d %H:%M:%S') AS local
  FROM lookups
  WHERE pick_year BETWEEN 0 AND 9999 AND pick_month BETWEEN 0 AND 99 AND pick_day BETWEEN 0 AND 99 AND pick_hour BETWEEN 0 AND 99
)
SELECT k.lookup_id,
       CASE WHEN timezone('America/New_York', timezone('UTC', l.local + INTERVAL 4 HOUR)) = l.local
            THEN l.local + INTERVAL 4 HOUR ELSE l.local + INTERVAL 5 HOUR END AS instant
FROM lookups k LEFT JOIN l ON l.lookup_id = k.lookup_id
