-- The half-angle alert of the clean batch of 2019-07-14 with limit 50.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(time21_5, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T([01]?[0-9]|2[0-3]):[0-5]?[0-9]Z') THEN try_strptime(time21_5, '%Y-%m-%dT%H:%MZ') END AS ts FROM cme_analyses),
kept AS (
  SELECT * FROM parsed
  WHERE CAST(ts AS DATE) BETWEEN DATE '2019-07-07' AND DATE '2019-07-14' AND isMostAccurate AND speed >= 500 AND NOT isnan(speed) AND halfAngle >= 30 AND NOT isnan(halfAngle) AND time21_5 IS NOT NULL AND type IS NOT NULL AND catalog IS NOT NULL AND note IS NOT NULL AND link IS NOT NULL AND isMostAccurate IS NOT NULL AND associatedCMEID IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude) AND halfAngle IS NOT NULL AND NOT isnan(halfAngle) AND speed IS NOT NULL AND NOT isnan(speed)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY time21_5 ORDER BY src_seq) AS rn FROM kept),
clean AS (SELECT * FROM ranked WHERE rn = 1)
SELECT '2019-07-14' AS process_date, '50' AS threshold, count(*) AS n_records,
       'CME ETL MAX HALF ANGLE EXCEEDED' AS subject,
       'Max half angle of 50 exceeded for ' || count(*) || ' record(s)' AS body
FROM clean WHERE halfAngle > CAST(50 AS FLOAT) HAVING count(*) > 0
