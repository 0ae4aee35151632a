-- Landed analyses whose event date lies in [2019-07-07, 2019-07-14].
SELECT * FROM cme_analyses
WHERE CAST(CASE WHEN regexp_full_match(time21_5, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T([01]?[0-9]|2[0-3]):[0-5]?[0-9]Z') THEN try_strptime(time21_5, '%Y-%m-%dT%H:%MZ') END AS DATE) BETWEEN DATE '2019-07-07' AND DATE '2019-07-14'
