WITH incoming AS (SELECT 0 AS grp, * FROM kline_batches), {checks}
SELECT column_name, null_count FROM (
    SELECT 'open_time' AS column_name, null_open_time AS null_count FROM totals
    UNION ALL SELECT 'close_time', null_close_time FROM totals
    UNION ALL SELECT 'symbol', null_symbol FROM totals
    UNION ALL SELECT 'open', null_open FROM totals
    UNION ALL SELECT 'high', null_high FROM totals
    UNION ALL SELECT 'low', null_low FROM totals
    UNION ALL SELECT 'close', null_close FROM totals
)
