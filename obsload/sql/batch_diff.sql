-- How reloading 2019-07-14 would change its stored batch, per event-time text.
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
stored AS (SELECT * FROM cme_loaded WHERE process_date = '2019-07-14'),
keys AS (SELECT datetime_event FROM stored UNION SELECT datetime_event FROM clean)
SELECT k.datetime_event,
  CASE WHEN NOT EXISTS (SELECT 1 FROM stored s WHERE s.datetime_event = k.datetime_event) THEN 'added'
       WHEN NOT EXISTS (SELECT 1 FROM clean c WHERE c.datetime_event = k.datetime_event) THEN 'removed'
       WHEN EXISTS (
         SELECT 1 FROM stored s JOIN clean c USING (datetime_event)
         WHERE s.datetime_event = k.datetime_event AND NOT (
           s.type_event IS NOT DISTINCT FROM c.type_event AND s.catalog_event IS NOT DISTINCT FROM c.catalog_event
           AND s.date_event IS NOT DISTINCT FROM c.date_event AND s.time_event IS NOT DISTINCT FROM c.time_event
           AND s.note IS NOT DISTINCT FROM c.note AND s.link IS NOT DISTINCT FROM c.link
           AND s.isMostAccurate IS NOT DISTINCT FROM c.isMostAccurate AND s.associatedCMEID IS NOT DISTINCT FROM c.associatedCMEID
           AND s.latitude IS NOT DISTINCT FROM c.latitude AND s.longitude IS NOT DISTINCT FROM c.longitude
           AND s.halfAngle IS NOT DISTINCT FROM c.halfAngle AND s.speed IS NOT DISTINCT FROM c.speed)
       ) THEN 'changed'
       ELSE 'same' END AS change,
  (SELECT count(*) FROM stored s WHERE s.datetime_event = k.datetime_event) AS n_stored
FROM keys k
