WITH incoming AS (SELECT batch_id AS grp, * FROM kline_batches), {checks}
SELECT grp AS batch_id, ordinal, check_name, violations, violations = 0 AS passed FROM report
