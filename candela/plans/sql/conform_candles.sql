SELECT open_time, close_time, symbol, "interval", open, high, low, close, volume, quote_asset_volume,
    number_of_trades, taker_buy_base_volume, taker_buy_quote_volume
FROM kline_batches
WHERE open_time IS NOT NULL AND close_time IS NOT NULL AND symbol IS NOT NULL AND "interval" IS NOT NULL
  AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
