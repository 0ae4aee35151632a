-- Analyses with halfAngle >= 30, NaN excluded.
SELECT * FROM cme_analyses WHERE halfAngle >= CAST(30 AS FLOAT) AND NOT isnan(halfAngle)
