-- Analyses whose event time is before the watermark: the latest event time among rows
-- that landed strictly earlier, minus 14 days.
WITH v AS (SELECT DISTINCT src_seq, time21_5, landed_at, CASE WHEN regexp_full_match(time21_5, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T([01]?[0-9]|2[0-3]):[0-5]?[0-9]Z') THEN try_strptime(time21_5, '%Y-%m-%dT%H:%MZ') END AS ts FROM cme_analyses WHERE (CASE WHEN regexp_full_match(time21_5, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T([01]?[0-9]|2[0-3]):[0-5]?[0-9]Z') THEN try_strptime(time21_5, '%Y-%m-%dT%H:%MZ') END) IS NOT NULL),
w AS (
  SELECT *, max(ts) OVER (ORDER BY landed_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) - INTERVAL 14 DAY AS watermark
  FROM v
)
SELECT src_seq, time21_5, landed_at, watermark FROM w WHERE ts < watermark
