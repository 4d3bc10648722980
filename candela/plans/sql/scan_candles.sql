SELECT open_time, close_time, symbol, "interval", open, high, low, close, volume, quote_asset_volume,
    number_of_trades, taker_buy_base_volume, taker_buy_quote_volume,
    CAST(timezone('UTC', open_time) AS DATE) AS open_date
FROM stored_klines
WHERE symbol IN ('VELDRAUSDT', (SELECT min(symbol) FROM stored_klines WHERE symbol <> 'VELDRAUSDT'))
  AND open_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00'
  AND open_time <= TIMESTAMPTZ '2025-03-31 23:59:59.999+00'
