-- The feed request of every valid run request.
WITH r AS (
  SELECT run_id, CASE WHEN process_date IS NULL THEN CAST(requested_at AS DATE)
    ELSE CAST(CASE WHEN regexp_full_match(regexp_replace(process_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                   THEN try_strptime(regexp_replace(process_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') END AS DATE) END AS d
  FROM run_requests
)
SELECT run_id, strftime(d, '%Y-%m-%d') AS process_date,
       'https://feed.example.invalid/v1/CMEAnalysis?startDate=' || strftime(d - 7, '%Y-%m-%d') || '&endDate=' || strftime(d, '%Y-%m-%d')
       || '&mostAccurateOnly=true&speed=500&halfAngle=30&catalog=ALL' AS url
FROM r WHERE d IS NOT NULL
