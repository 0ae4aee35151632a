-- Once the whole table has streamed: rows of each weekly batch above each limit of profile default.
WITH dates AS (SELECT CAST(d AS DATE) AS pd FROM generate_series(TIMESTAMP '2016-01-03', TIMESTAMP '2025-12-21', INTERVAL 7 DAY) AS t(d)),
parsed AS (SELECT *, CASE WHEN regexp_full_match(time21_5, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T([01]?[0-9]|2[0-3]):[0-5]?[0-9]Z') THEN try_strptime(time21_5, '%Y-%m-%dT%H:%MZ') END AS ts FROM cme_analyses),
kept AS (
  SELECT p.*, dates.pd FROM parsed p JOIN dates ON CAST(p.ts AS DATE) BETWEEN dates.pd - 7 AND dates.pd
  WHERE isMostAccurate AND speed >= 500 AND NOT isnan(speed) AND halfAngle >= 30 AND NOT isnan(halfAngle) AND time21_5 IS NOT NULL AND type IS NOT NULL AND catalog IS NOT NULL AND note IS NOT NULL AND link IS NOT NULL AND isMostAccurate IS NOT NULL AND associatedCMEID IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude) AND halfAngle IS NOT NULL AND NOT isnan(halfAngle) AND speed IS NOT NULL AND NOT isnan(speed)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY pd, time21_5 ORDER BY src_seq) AS rn FROM kept),
clean AS (
  SELECT time21_5 AS datetime_event, type AS type_event, catalog AS catalog_event, substring(note, 1, 255) AS note,
         link, isMostAccurate, associatedCMEID, latitude, longitude, halfAngle, speed,
         strftime(ts, '%Y-%m-%d') AS date_event, strftime(ts, '%H:%M:00') AS time_event, strftime(pd, '%Y-%m-%d') AS process_date
  FROM ranked WHERE rn = 1
),
rules AS (SELECT DISTINCT rule_name, column_name, limit_text, CASE WHEN regexp_full_match(trim(limit_text), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(limit_text) AS FLOAT) END AS limit_value FROM threshold_rules WHERE profile = 'default'),
counted AS (
  SELECT c.process_date, r.rule_name, r.limit_text,
         count(*) FILTER (WHERE CASE r.column_name WHEN 'speed' THEN c.speed ELSE c.halfAngle END > r.limit_value) AS n_records
  FROM clean c CROSS JOIN rules r GROUP BY c.process_date, r.rule_name, r.limit_text
)
SELECT process_date, rule_name AS rule, n_records FROM counted WHERE n_records > 0
