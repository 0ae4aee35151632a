-- Once the whole table has streamed: one analysis per non-null time21_5 text, lowest src_seq.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY time21_5 ORDER BY src_seq) AS rn FROM cme_analyses WHERE time21_5 IS NOT NULL
) WHERE rn = 1
