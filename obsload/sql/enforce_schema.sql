-- Required-field and time checks of every accepted response.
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
)
SELECT g.fetch_id,
       (SELECT count(*) FROM records r WHERE r.fetch_id = g.fetch_id) AS n_records,
       (SELECT count(*) FROM records r WHERE r.fetch_id = g.fetch_id AND (time21_5 IS NULL OR type IS NULL OR isMostAccurate IS NULL OR latitude IS NULL OR longitude IS NULL OR halfAngle IS NULL OR speed IS NULL)) AS n_missing_required,
       (SELECT count(*) FROM records r WHERE r.fetch_id = g.fetch_id AND time21_5 IS NOT NULL AND (CASE WHEN regexp_full_match(time21_5, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T([01]?[0-9]|2[0-3]):[0-5]?[0-9]Z') THEN try_strptime(time21_5, '%Y-%m-%dT%H:%MZ') END) IS NULL) AS n_unparsed_time,
       (SELECT count(*) FROM records r WHERE r.fetch_id = g.fetch_id AND (time21_5 IS NULL OR type IS NULL OR isMostAccurate IS NULL OR latitude IS NULL OR longitude IS NULL OR halfAngle IS NULL OR speed IS NULL)) = 0 AS accepted
FROM gate g WHERE g.reason IS NULL
