SELECT open_time, close_time, symbol, "interval", open, high, low, close, volume, quote_asset_volume,
    number_of_trades, taker_buy_base_volume, taker_buy_quote_volume,
    CAST(year(timezone('UTC', open_time)) AS INTEGER) AS year,
    CAST(month(timezone('UTC', open_time)) AS INTEGER) AS month,
    CAST(day(timezone('UTC', open_time)) AS INTEGER) AS day,
    CAST(timezone('UTC', open_time) AS DATE) AS open_date
FROM stored_klines
