-- One current row per event-time text: latest batch date, then highest id.
SELECT datetime_event, type_event, catalog_event, date_event, time_event, note, link, isMostAccurate, associatedCMEID, latitude, longitude, halfAngle, speed, id, process_date FROM (
  SELECT *, row_number() OVER (PARTITION BY datetime_event ORDER BY CAST(CASE WHEN regexp_full_match(process_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(process_date, '%Y-%m-%d') END AS DATE) DESC NULLS LAST, id DESC) AS rn FROM cme_loaded
) WHERE rn = 1
