-- Rows failing each target check.
WITH t AS (SELECT *, CASE WHEN regexp_full_match(datetime_event, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T([01]?[0-9]|2[0-3]):[0-5]?[0-9]Z') THEN try_strptime(datetime_event, '%Y-%m-%dT%H:%MZ') END AS ts, CAST(CASE WHEN regexp_full_match(process_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(process_date, '%Y-%m-%d') END AS DATE) AS d FROM cme_loaded)
SELECT 'null_required' AS check_name, count(*) FILTER (WHERE datetime_event IS NULL OR type_event IS NULL OR isMostAccurate IS NULL OR latitude IS NULL OR longitude IS NULL OR halfAngle IS NULL OR speed IS NULL OR id IS NULL) AS n_rows FROM t
UNION ALL SELECT 'duplicate_id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM cme_loaded GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'null_batch', count(*) FILTER (WHERE process_date IS NULL) FROM t
UNION ALL SELECT 'unpadded_batch', count(*) FILTER (WHERE d IS NOT NULL AND process_date <> strftime(d, '%Y-%m-%d')) FROM t
UNION ALL SELECT 'double_loaded', coalesce(sum(n), 0) FROM (
  SELECT count(*) AS n FROM cme_loaded
  GROUP BY datetime_event, type_event, catalog_event, date_event, time_event, note, link, isMostAccurate, associatedCMEID, latitude, longitude, halfAngle, speed, process_date
  HAVING count(*) > 1)
UNION ALL SELECT 'too_long_chars', count(*) FILTER (WHERE
  coalesce(length(datetime_event), 0) > 256 OR coalesce(length(type_event), 0) > 256 OR coalesce(length(catalog_event), 0) > 256
  OR coalesce(length(date_event), 0) > 256 OR coalesce(length(time_event), 0) > 256 OR coalesce(length(note), 0) > 256
  OR coalesce(length(link), 0) > 256 OR coalesce(length(associatedCMEID), 0) > 256 OR coalesce(length(process_date), 0) > 256) FROM t
UNION ALL SELECT 'too_long_bytes', count(*) FILTER (WHERE
  coalesce(octet_length(encode(datetime_event)), 0) > 256 OR coalesce(octet_length(encode(type_event)), 0) > 256
  OR coalesce(octet_length(encode(catalog_event)), 0) > 256 OR coalesce(octet_length(encode(date_event)), 0) > 256
  OR coalesce(octet_length(encode(time_event)), 0) > 256 OR coalesce(octet_length(encode(note)), 0) > 256
  OR coalesce(octet_length(encode(link)), 0) > 256 OR coalesce(octet_length(encode(associatedCMEID)), 0) > 256
  OR coalesce(octet_length(encode(process_date)), 0) > 256) FROM t
UNION ALL SELECT 'date_mismatch', count(*) FILTER (WHERE ts IS NULL OR date_event IS DISTINCT FROM strftime(ts, '%Y-%m-%d') OR time_event IS DISTINCT FROM strftime(ts, '%H:%M:00')) FROM t
