-- Each distinct analysis paired with every weekly batch window holding it.
WITH dates AS (SELECT CAST(d AS DATE) AS pd FROM generate_series(TIMESTAMP '2016-01-03', TIMESTAMP '2025-12-21', INTERVAL 7 DAY) AS t(d)),
parsed AS (SELECT DISTINCT src_seq, CAST(CASE WHEN regexp_full_match(time21_5, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T([01]?[0-9]|2[0-3]):[0-5]?[0-9]Z') THEN try_strptime(time21_5, '%Y-%m-%dT%H:%MZ') END AS DATE) AS d FROM cme_analyses)
SELECT DISTINCT src_seq, strftime(pd, '%Y-%m-%d') AS process_date
FROM parsed JOIN dates ON parsed.d BETWEEN dates.pd - 7 AND dates.pd
