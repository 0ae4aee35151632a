-- The fetch a run would use for every process date, and how often the date was fetched.
SELECT process_date, fetch_id, status, fetched_at, n_fetches FROM (
  SELECT strftime(d, '%Y-%m-%d') AS process_date, fetch_id, status, fetched_at,
         count(*) OVER (PARTITION BY d) AS n_fetches,
         row_number() OVER (PARTITION BY d ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM (SELECT *, CAST(CASE WHEN regexp_full_match(process_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(process_date, '%Y-%m-%d') END AS DATE) AS d FROM feed_responses) WHERE d IS NOT NULL
) WHERE rn = 1
