-- Every threshold rule with its limit read as a float and whether it is usable.
SELECT profile, rule_name, CASE WHEN regexp_full_match(trim(limit_text), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(limit_text) AS FLOAT) END AS limit_value,
       (CASE WHEN regexp_full_match(trim(limit_text), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(limit_text) AS FLOAT) END) IS NOT NULL AND coalesce(column_name IN ('speed', 'halfAngle'), false) AS valid
FROM threshold_rules
