-- The target without batch 2019-07-14.
SELECT datetime_event, type_event, catalog_event, date_event, time_event, note, link, isMostAccurate, associatedCMEID, latitude, longitude, halfAngle, speed, id, process_date FROM cme_loaded WHERE process_date IS DISTINCT FROM '2019-07-14'
