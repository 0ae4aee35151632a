-- Analyses with speed >= 500, NaN excluded.
SELECT * FROM cme_analyses WHERE speed >= CAST(500 AS FLOAT) AND NOT isnan(speed)
