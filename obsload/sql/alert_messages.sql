-- Alert rows of profile default that fire on the clean batch of 2019-07-14.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(time21_5, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T([01]?[0-9]|2[0-3]):[0-5]?[0-9]Z') THEN try_strptime(time21_5, '%Y-%m-%dT%H:%MZ') END AS ts FROM cme_analyses),
kept AS (
  SELECT * FROM parsed
  WHERE CAST(ts AS DATE) BETWEEN DATE '2019-07-07' AND DATE '2019-07-14' AND isMostAccurate AND speed >= 500 AND NOT isnan(speed) AND halfAngle >= 30 AND NOT isnan(halfAngle) AND time21_5 IS NOT NULL AND type IS NOT NULL AND catalog IS NOT NULL AND note IS NOT NULL AND link IS NOT NULL AND isMostAccurate IS NOT NULL AND associatedCMEID IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude) AND halfAngle IS NOT NULL AND NOT isnan(halfAngle) AND speed IS NOT NULL AND NOT isnan(speed)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY time21_5 ORDER BY src_seq) AS rn FROM kept),
clean AS (SELECT * FROM ranked WHERE rn = 1),
rules AS (SELECT DISTINCT rule_name, column_name, limit_text, CASE WHEN regexp_full_match(trim(limit_text), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(limit_text) AS FLOAT) END AS limit_value FROM threshold_rules WHERE profile = 'default'),
counted AS (
  SELECT r.rule_name, r.limit_text,
         (SELECT count(*) FROM clean c
          WHERE CASE r.column_name WHEN 'speed' THEN c.speed ELSE c.halfAngle END > r.limit_value) AS n_records
  FROM rules r
)
SELECT '2019-07-14' AS process_date, rule_name AS rule, limit_text AS threshold, n_records,
       CASE rule_name WHEN 'max_speed' THEN 'CME ETL MAX SPEED EXCEEDED' ELSE 'CME ETL MAX HALF ANGLE EXCEEDED' END AS subject,
       CASE rule_name WHEN 'max_speed' THEN 'Max speed' ELSE 'Max half angle' END || ' of ' || limit_text || ' exceeded for ' || n_records || ' record(s)' AS body
FROM counted WHERE n_records > 0
