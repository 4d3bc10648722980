SELECT CAST(row_number() OVER (ORDER BY open_time, symbol, "interval", close, volume) AS INTEGER) AS rank,
    symbol, "interval", open_time, open, high, low, close, volume
FROM stored_klines
ORDER BY open_time, symbol, "interval", close, volume
LIMIT 5
