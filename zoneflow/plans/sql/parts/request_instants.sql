-- Each request's time text, spaces turned back into '+', as an instant when it
-- is a whole ISO-8601 date-time with a Z or +HH:MM / -HH:MM offset.
WITH t AS (
  SELECT lookup_id, replace(time_param, ' ', '+') AS s FROM lookups
), m AS (
  SELECT lookup_id, s,
         regexp_full_match(coalesce(s, ''), '(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(:(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})') AS ok,
         regexp_extract(s, '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(:(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$',
                        ['y', 'mo', 'd', 'h', 'mi', 'sx', 'sec', 'frac', 'zone']) AS p
  FROM t
), v AS (
  SELECT lookup_id, ok, p.zone AS zone,
         CASE WHEN p.sec = '' THEN '00' ELSE p.sec END AS sec,
         try_strptime(p.y || '-' || p.mo || '-' || p.d || ' ' || p.h || ':' || p.mi || ':' ||
                      CASE WHEN p.sec = '' THEN '00' ELSE p.sec END, '%Y-%m-%d %H:%M:%S') AS wall,
         CASE WHEN p.frac = '' THEN 0 ELSE CAST(rpad(substr(p.frac, 2, 6), 6, '0') AS BIGINT) END AS micros
  FROM m
), o AS (
  SELECT *,
         CASE WHEN zone = 'Z' THEN 0
              ELSE (CASE WHEN substr(zone, 1, 1) = '-' THEN -1 ELSE 1 END)
                   * (CAST(substr(zone, 2, 2) AS INTEGER) * 3600 + CAST(substr(zone, 5, 2) AS INTEGER) * 60) END AS offset_s,
         CASE WHEN zone = 'Z' THEN TRUE
              ELSE CAST(substr(zone, 5, 2) AS INTEGER) < 60
                   AND CAST(substr(zone, 2, 2) AS INTEGER) * 60 + CAST(substr(zone, 5, 2) AS INTEGER) <= 18 * 60 END AS zone_ok
  FROM v WHERE ok
)
SELECT t.lookup_id,
       CASE WHEN o.wall IS NOT NULL AND o.zone_ok AND CAST(o.sec AS INTEGER) < 60
            THEN o.wall + to_microseconds(o.micros) - to_seconds(o.offset_s) END AS instant
FROM lookups t LEFT JOIN o ON o.lookup_id = t.lookup_id
