WITH incoming AS (SELECT 0 AS grp, * FROM kline_batches), {checks}
SELECT COALESCE(total_rows, 0) AS total_rows,
    COALESCE(total_rows - clean_keys, 0) AS failed_rows,
    COALESCE(CAST(clean_keys AS DOUBLE) / NULLIF(total_rows, 0), 0.0) AS pass_rate,
    failed_check IS NULL AS passed
FROM (SELECT 1) one LEFT JOIN verdict ON true
