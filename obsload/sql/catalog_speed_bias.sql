-- Differences between the mean speeds that two catalogs give the CMEs both measured.
WITH analyses AS (
  SELECT DISTINCT time21_5, type, catalog, note, link, isMostAccurate, associatedCMEID, latitude, longitude, halfAngle, speed
  FROM cme_analyses WHERE associatedCMEID IS NOT NULL AND catalog IS NOT NULL AND isfinite(speed)
),
speeds AS (
  SELECT associatedCMEID AS cme, upper(regexp_replace(catalog, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS catalog, avg(CAST(speed AS DOUBLE)) AS speed
  FROM analyses GROUP BY ALL
)
SELECT a.catalog AS catalog_a, b.catalog AS catalog_b, count(*) AS n_cmes, avg(a.speed - b.speed) AS mean_diff, avg(abs(a.speed - b.speed)) AS mean_abs_diff
FROM speeds a JOIN speeds b ON a.cme = b.cme AND a.catalog < b.catalog
GROUP BY ALL
