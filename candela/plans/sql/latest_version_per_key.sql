SELECT batch_id, ingested_at,
    count(*) OVER (PARTITION BY symbol, "interval", open_time) AS versions,
    open_time, close_time, symbol, "interval", open, high, low, close, volume, quote_asset_volume,
    number_of_trades, taker_buy_base_volume, taker_buy_quote_volume
FROM kline_batches
WHERE symbol IS NOT NULL AND "interval" IS NOT NULL AND open_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY ingested_at DESC, batch_id DESC, (close_time IS NOT NULL)::INT + (open IS NOT NULL)::INT + (high IS NOT NULL)::INT + (low IS NOT NULL)::INT + (close IS NOT NULL)::INT + (volume IS NOT NULL)::INT + (quote_asset_volume IS NOT NULL)::INT + (number_of_trades IS NOT NULL)::INT + (taker_buy_base_volume IS NOT NULL)::INT + (taker_buy_quote_volume IS NOT NULL)::INT DESC, close_time DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, quote_asset_volume DESC NULLS LAST, number_of_trades DESC NULLS LAST, taker_buy_base_volume DESC NULLS LAST, taker_buy_quote_volume DESC NULLS LAST) = 1
