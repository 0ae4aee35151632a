-- Analyses flagged most accurate.
SELECT * FROM cme_analyses WHERE isMostAccurate
