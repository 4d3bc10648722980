SELECT symbol, "interval", max(epoch_ms(close_time)) + 1 AS start_ms, CAST(1751327999000 AS BIGINT) AS end_ms,
    1000 AS batch_size, 'upsert' AS mode
FROM stored_klines
GROUP BY symbol, "interval"
HAVING max(epoch_ms(close_time)) + 1 <= 1751327999000
