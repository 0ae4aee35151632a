-- Stored rows whose batch key, read as a date, lies in [2019-06-30, 2019-07-28].
SELECT datetime_event, type_event, catalog_event, date_event, time_event, note, link, isMostAccurate, associatedCMEID, latitude, longitude, halfAngle, speed, id, process_date FROM cme_loaded WHERE CAST(CASE WHEN regexp_full_match(process_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(process_date, '%Y-%m-%d') END AS DATE) BETWEEN DATE '2019-06-30' AND DATE '2019-07-28'
