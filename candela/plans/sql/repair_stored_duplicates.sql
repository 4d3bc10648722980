SELECT open_time, close_time, symbol, "interval", open, high, low, close, volume, quote_asset_volume,
    number_of_trades, taker_buy_base_volume, taker_buy_quote_volume,
    CAST(timezone('UTC', open_time) AS DATE) AS open_date
FROM stored_klines
QUALIFY row_number() OVER (
    PARTITION BY symbol, "interval", open_time
    ORDER BY volume DESC,
        (quote_asset_volume IS NOT NULL)::INT + (number_of_trades IS NOT NULL)::INT
        + (taker_buy_base_volume IS NOT NULL)::INT + (taker_buy_quote_volume IS NOT NULL)::INT DESC
) = 1
