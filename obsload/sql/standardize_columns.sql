-- Feed fields renamed to target names, stamped with process date 2019-07-14.
SELECT src_seq, time21_5 AS datetime_event, type AS type_event, catalog AS catalog_event, note, link,
       isMostAccurate, associatedCMEID, latitude, longitude, halfAngle, speed, '2019-07-14' AS process_date
FROM cme_analyses
