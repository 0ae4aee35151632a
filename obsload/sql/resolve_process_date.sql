-- Each run request's validated process date and window.
WITH r AS (
  SELECT run_id, CASE WHEN process_date IS NULL THEN CAST(requested_at AS DATE)
    ELSE CAST(CASE WHEN regexp_full_match(regexp_replace(process_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                   THEN try_strptime(regexp_replace(process_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') END AS DATE) END AS d
  FROM run_requests
)
SELECT run_id, d IS NOT NULL AS valid, strftime(d, '%Y-%m-%d') AS process_date, d - 7 AS start_date, d AS end_date FROM r
