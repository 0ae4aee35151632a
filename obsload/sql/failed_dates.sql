-- Process dates whose latest fetch cannot be loaded.
WITH g0 AS (
  SELECT *, coalesce(status = 200 AND regexp_replace(body, '^\s+|\s+$', '', 'g') <> '' AND json_valid(body), false) AS parsable
  FROM feed_responses
),
g1 AS (SELECT *, json_type(CASE WHEN parsable THEN body ELSE 'null' END) AS jtype FROM g0),
g2 AS (
  SELECT *, (SELECT count(*) FROM json_each(CASE WHEN jtype = 'ARRAY' THEN g1.body ELSE '[]' END) e WHERE e.type <> 'OBJECT') AS n_not_object
  FROM g1
),
gate AS (
  SELECT * EXCLUDE (parsable, jtype, n_not_object), CASE
      WHEN status IS NULL THEN 'no_response'
      WHEN status <> 200 THEN 'http_' || CAST(status AS VARCHAR)
      WHEN body IS NULL OR regexp_replace(body, '^\s+|\s+$', '', 'g') = '' THEN 'empty_body'
      WHEN NOT parsable THEN 'malformed_json'
      WHEN jtype <> 'ARRAY' THEN 'not_array'
      WHEN n_not_object > 0 THEN 'not_array'
    END AS reason
  FROM g2
),
records AS (
  SELECT g.fetch_id, g.process_date AS raw_date, CAST(e.key AS BIGINT) + 1 AS src_seq,
         json_extract_string(e.value, '$.time21_5') AS time21_5,
         json_extract_string(e.value, '$.type') AS type,
         json_extract_string(e.value, '$.catalog') AS catalog,
         json_extract_string(e.value, '$.note') AS note,
         json_extract_string(e.value, '$.link') AS link,
         TRY_CAST(json_extract_string(e.value, '$.isMostAccurate') AS BOOLEAN) AS isMostAccurate,
         json_extract_string(e.value, '$.associatedCMEID') AS associatedCMEID,
         TRY_CAST(json_extract_string(e.value, '$.latitude') AS FLOAT) AS latitude,
         TRY_CAST(json_extract_string(e.value, '$.longitude') AS FLOAT) AS longitude,
         TRY_CAST(json_extract_string(e.value, '$.halfAngle') AS FLOAT) AS halfAngle,
         TRY_CAST(json_extract_string(e.value, '$.speed') AS FLOAT) AS speed
  FROM gate g, json_each(CASE WHEN g.reason IS NULL THEN g.body ELSE '[]' END) e
  WHERE g.reason IS NULL
),
fetches AS (SELECT fetch_id, process_date, fetched_at, status, reason AS gate_reason, CAST(CASE WHEN regexp_full_match(process_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(process_date, '%Y-%m-%d') END AS DATE) AS d FROM gate),
checks AS (
  SELECT fetch_id, count(*) FILTER (WHERE (time21_5 IS NULL OR type IS NULL OR isMostAccurate IS NULL OR latitude IS NULL OR longitude IS NULL OR halfAngle IS NULL OR speed IS NULL)) AS n_missing,
         count(*) FILTER (WHERE time21_5 IS NOT NULL AND type IS NOT NULL AND catalog IS NOT NULL AND note IS NOT NULL AND link IS NOT NULL AND isMostAccurate IS NOT NULL AND associatedCMEID IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude) AND halfAngle IS NOT NULL AND NOT isnan(halfAngle) AND speed IS NOT NULL AND NOT isnan(speed) AND (CASE WHEN regexp_full_match(time21_5, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T([01]?[0-9]|2[0-3]):[0-5]?[0-9]Z') THEN try_strptime(time21_5, '%Y-%m-%dT%H:%MZ') END) IS NULL) AS n_bad_time
  FROM records GROUP BY fetch_id
),
fetch_clean_rows AS (
  SELECT * FROM (
    SELECT r.*, f.d, CASE WHEN regexp_full_match(time21_5, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T([01]?[0-9]|2[0-3]):[0-5]?[0-9]Z') THEN try_strptime(time21_5, '%Y-%m-%dT%H:%MZ') END AS ts, row_number() OVER (PARTITION BY r.fetch_id, r.time21_5 ORDER BY r.src_seq) AS rn
    FROM records r JOIN fetches f USING (fetch_id)
    WHERE CAST((CASE WHEN regexp_full_match(time21_5, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T([01]?[0-9]|2[0-3]):[0-5]?[0-9]Z') THEN try_strptime(time21_5, '%Y-%m-%dT%H:%MZ') END) AS DATE) BETWEEN f.d - 7 AND f.d AND isMostAccurate AND speed >= 500 AND NOT isnan(speed) AND halfAngle >= 30 AND NOT isnan(halfAngle) AND time21_5 IS NOT NULL AND type IS NOT NULL AND catalog IS NOT NULL AND note IS NOT NULL AND link IS NOT NULL AND isMostAccurate IS NOT NULL AND associatedCMEID IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude) AND halfAngle IS NOT NULL AND NOT isnan(halfAngle) AND speed IS NOT NULL AND NOT isnan(speed)
  ) WHERE rn = 1
),
outcomes AS (
  SELECT f.fetch_id, f.d, f.fetched_at, f.status,
         coalesce(strftime(f.d, '%Y-%m-%d'), f.process_date) AS process_date,
         CASE WHEN f.d IS NULL THEN 'bad_process_date'
              WHEN f.gate_reason IS NOT NULL THEN f.gate_reason
              WHEN coalesce(c.n_missing, 0) > 0 THEN 'missing_required'
              WHEN coalesce(c.n_bad_time, 0) > 0 THEN 'bad_time' END AS reason,
         (SELECT count(*) FROM fetch_clean_rows x WHERE x.fetch_id = f.fetch_id) AS n_clean
  FROM fetches f LEFT JOIN checks c USING (fetch_id)
),
chosen AS (
  SELECT * FROM (
    SELECT o.*, count(*) OVER (PARTITION BY d) AS n_fetches,
           row_number() OVER (PARTITION BY d ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM outcomes o WHERE d IS NOT NULL
  ) WHERE rn = 1
)
SELECT strftime(d, '%Y-%m-%d') AS process_date, fetch_id, reason, n_fetches FROM chosen WHERE reason IS NOT NULL
