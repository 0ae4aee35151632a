-- The stored target, row for row.
SELECT datetime_event, type_event, catalog_event, date_event, time_event, note, link, isMostAccurate, associatedCMEID, latitude, longitude, halfAngle, speed, id, process_date FROM cme_loaded
