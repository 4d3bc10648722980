WITH incoming AS (SELECT batch_id AS grp, * FROM kline_batches), {checks}
SELECT grp AS batch_id, total_rows AS rows, failed_check IS NULL AS passed, failed_check FROM verdict
