SELECT symbol, "interval", open_time, open, high, low, close, volume
FROM stored_klines
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY open_time, "interval", close, volume) = 1
