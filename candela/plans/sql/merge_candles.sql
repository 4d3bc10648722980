WITH incoming AS (SELECT batch_id AS grp, * FROM kline_batches), {checks}, {merge}
SELECT * FROM merged
