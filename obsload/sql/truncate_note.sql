-- Notes cut to 255 code points, with whether they were cut.
SELECT DISTINCT src_seq, substring(note, 1, 255) AS note, length(note) > 255 AS truncated FROM cme_analyses
