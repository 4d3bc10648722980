SELECT symbol, "interval", count(*) AS candles, max(open_time) AS last_open_time,
    max(epoch_ms(close_time)) + 1 AS next_start_ms
FROM stored_klines
GROUP BY symbol, "interval"
