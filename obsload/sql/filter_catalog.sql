-- Catalog ALL keeps every analysis.
SELECT * FROM cme_analyses
