-- Distinct analyses kept out of every batch by bad data, with the first reason.
SELECT DISTINCT src_seq, file_id, time21_5,
  CASE WHEN time21_5 IS NULL THEN 'null_time'
       WHEN (CASE WHEN regexp_full_match(time21_5, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T([01]?[0-9]|2[0-3]):[0-5]?[0-9]Z') THEN try_strptime(time21_5, '%Y-%m-%dT%H:%MZ') END) IS NULL THEN 'bad_time'
       WHEN type IS NULL OR isMostAccurate IS NULL OR latitude IS NULL OR longitude IS NULL OR halfAngle IS NULL OR speed IS NULL THEN 'missing_required'
       WHEN isnan(latitude) OR isnan(longitude) OR isnan(halfAngle) OR isnan(speed) THEN 'nan_value'
       WHEN catalog IS NULL OR note IS NULL OR link IS NULL OR associatedCMEID IS NULL THEN 'missing_optional'
  END AS reason
FROM cme_analyses
WHERE time21_5 IS NULL OR (CASE WHEN regexp_full_match(time21_5, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T([01]?[0-9]|2[0-3]):[0-5]?[0-9]Z') THEN try_strptime(time21_5, '%Y-%m-%dT%H:%MZ') END) IS NULL
   OR type IS NULL OR isMostAccurate IS NULL OR latitude IS NULL OR longitude IS NULL OR halfAngle IS NULL OR speed IS NULL
   OR isnan(latitude) OR isnan(longitude) OR isnan(halfAngle) OR isnan(speed)
   OR catalog IS NULL OR note IS NULL OR link IS NULL OR associatedCMEID IS NULL
