WITH incoming AS (SELECT 0 AS grp, * FROM kline_batches), {checks}
SELECT ordinal, check_name, violations, violations = 0 AS passed, message FROM report
