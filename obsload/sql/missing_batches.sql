-- Weekly dates with no batch stored under their yyyy-MM-dd text.
WITH dates AS (SELECT CAST(d AS DATE) AS pd FROM generate_series(TIMESTAMP '2016-01-03', TIMESTAMP '2025-12-21', INTERVAL 7 DAY) AS t(d)),
t AS (SELECT process_date, CAST(CASE WHEN regexp_full_match(process_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(process_date, '%Y-%m-%d') END AS DATE) AS d FROM cme_loaded)
SELECT strftime(pd, '%Y-%m-%d') AS process_date,
       (SELECT count(*) FROM t WHERE t.d = dates.pd AND t.process_date <> strftime(dates.pd, '%Y-%m-%d')) AS unpadded_rows
FROM dates
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.process_date = strftime(dates.pd, '%Y-%m-%d'))
