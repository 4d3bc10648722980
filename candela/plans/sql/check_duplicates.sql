WITH incoming AS (SELECT 0 AS grp, * FROM kline_batches), {checks}
SELECT check_name, violations FROM report WHERE ordinal = 5
