-- Date and time of day of every distinct analysis with an event time.
SELECT DISTINCT src_seq, time21_5, strftime(ts, '%Y-%m-%d') AS date_event, strftime(ts, '%H:%M:00') AS time_event
FROM (SELECT src_seq, time21_5, CASE WHEN regexp_full_match(time21_5, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T([01]?[0-9]|2[0-3]):[0-5]?[0-9]Z') THEN try_strptime(time21_5, '%Y-%m-%dT%H:%MZ') END AS ts FROM cme_analyses WHERE time21_5 IS NOT NULL)
