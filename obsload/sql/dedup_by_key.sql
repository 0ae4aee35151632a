-- One analysis per exact time21_5 text (nulls form one group), lowest src_seq.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY time21_5 ORDER BY src_seq) AS rn FROM cme_analyses
) WHERE rn = 1
