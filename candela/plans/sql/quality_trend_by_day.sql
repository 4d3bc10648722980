WITH incoming AS (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS grp, * FROM kline_batches), {checks}
SELECT grp AS arrival_date, total_rows AS rows, v1 AS null_values, v2 AS ohlc_violations, v3 AS time_violations,
    v4 AS negative_volume, v5 AS duplicate_rows
FROM totals
