-- Analyses with speed strictly above 1000.
SELECT * FROM cme_analyses WHERE speed > CAST(1000 AS FLOAT) AND NOT isnan(speed)
