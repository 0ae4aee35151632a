-- Event-time keys held by two or more rows reaching deduplication, per weekly batch.
WITH dates AS (SELECT CAST(d AS DATE) AS pd FROM generate_series(TIMESTAMP '2016-01-03', TIMESTAMP '2025-12-21', INTERVAL 7 DAY) AS t(d)),
parsed AS (SELECT *, CASE WHEN regexp_full_match(time21_5, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T([01]?[0-9]|2[0-3]):[0-5]?[0-9]Z') THEN try_strptime(time21_5, '%Y-%m-%dT%H:%MZ') END AS ts FROM cme_analyses),
kept AS (
  SELECT p.*, dates.pd FROM parsed p JOIN dates ON CAST(p.ts AS DATE) BETWEEN dates.pd - 7 AND dates.pd
  WHERE isMostAccurate AND speed >= 500 AND NOT isnan(speed) AND halfAngle >= 30 AND NOT isnan(halfAngle) AND time21_5 IS NOT NULL AND type IS NOT NULL AND catalog IS NOT NULL AND note IS NOT NULL AND link IS NOT NULL AND isMostAccurate IS NOT NULL AND associatedCMEID IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude) AND halfAngle IS NOT NULL AND NOT isnan(halfAngle) AND speed IS NOT NULL AND NOT isnan(speed)
)
SELECT strftime(pd, '%Y-%m-%d') AS process_date, time21_5, count(*) AS n_rows,
       count(DISTINCT src_seq) AS n_distinct, min(src_seq) AS kept_src_seq
FROM kept GROUP BY pd, time21_5 HAVING count(*) >= 2
