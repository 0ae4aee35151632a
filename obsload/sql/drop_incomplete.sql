-- Analyses with all 11 feed fields present and no NaN.
SELECT * FROM cme_analyses WHERE time21_5 IS NOT NULL AND type IS NOT NULL AND catalog IS NOT NULL AND note IS NOT NULL AND link IS NOT NULL AND isMostAccurate IS NOT NULL AND associatedCMEID IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude) AND halfAngle IS NOT NULL AND NOT isnan(halfAngle) AND speed IS NOT NULL AND NOT isnan(speed)
