-- The target with the clean batch of 2019-07-14 appended under new ids.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(time21_5, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T([01]?[0-9]|2[0-3]):[0-5]?[0-9]Z') THEN try_strptime(time21_5, '%Y-%m-%dT%H:%MZ') END AS ts FROM cme_analyses),
kept AS (
  SELECT * FROM parsed
  WHERE CAST(ts AS DATE) BETWEEN DATE '2019-07-07' AND DATE '2019-07-14' AND isMostAccurate AND speed >= 500 AND NOT isnan(speed) AND halfAngle >= 30 AND NOT isnan(halfAngle) AND time21_5 IS NOT NULL AND type IS NOT NULL AND catalog IS NOT NULL AND note IS NOT NULL AND link IS NOT NULL AND isMostAccurate IS NOT NULL AND associatedCMEID IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude) AND halfAngle IS NOT NULL AND NOT isnan(halfAngle) AND speed IS NOT NULL AND NOT isnan(speed)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY time21_5 ORDER BY src_seq) AS rn FROM kept),
clean AS (
  SELECT time21_5 AS datetime_event, type AS type_event, catalog AS catalog_event,
         strftime(ts, '%Y-%m-%d') AS date_event, strftime(ts, '%H:%M:00') AS time_event, substring(note, 1, 255) AS note,
         link, isMostAccurate, associatedCMEID, latitude, longitude, halfAngle, speed, '2019-07-14' AS process_date
  FROM ranked WHERE rn = 1
),
base AS (SELECT coalesce(max(id), 0) AS m FROM cme_loaded),
new_rows AS (
  SELECT datetime_event, type_event, catalog_event, date_event, time_event, note, link, isMostAccurate, associatedCMEID,
         latitude, longitude, halfAngle, speed, (SELECT m FROM base) + row_number() OVER (ORDER BY datetime_event) AS id, process_date
  FROM clean
)
SELECT datetime_event, type_event, catalog_event, date_event, time_event, note, link, isMostAccurate, associatedCMEID, latitude, longitude, halfAngle, speed, id, process_date FROM cme_loaded
UNION ALL SELECT datetime_event, type_event, catalog_event, date_event, time_event, note, link, isMostAccurate, associatedCMEID, latitude, longitude, halfAngle, speed, id, process_date FROM new_rows
