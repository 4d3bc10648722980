WITH incoming AS (SELECT 0 AS grp, * FROM stored_klines), {checks}
SELECT ordinal, check_name, violations, violations = 0 AS passed FROM report
