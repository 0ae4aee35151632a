-- Distinct analyses that landed at least 8 days after their event time.
WITH parsed AS (SELECT DISTINCT src_seq, time21_5, landed_at, CASE WHEN regexp_full_match(time21_5, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T([01]?[0-9]|2[0-3]):[0-5]?[0-9]Z') THEN try_strptime(time21_5, '%Y-%m-%dT%H:%MZ') END AS ts FROM cme_analyses)
SELECT src_seq, time21_5, landed_at,
       CAST(floor(epoch_us(landed_at - ts) / 86400000000.0) AS INTEGER) AS lag_days,
       strftime(CAST(ts AS DATE) + CAST((7 - dayofweek(ts)) % 7 AS INTEGER), '%Y-%m-%d') AS process_date
FROM parsed
WHERE ts IS NOT NULL AND landed_at >= ts + INTERVAL 8 DAY
