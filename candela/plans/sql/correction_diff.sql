WITH latest AS (
    SELECT * FROM kline_batches
    WHERE symbol IS NOT NULL AND "interval" IS NOT NULL AND open_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY ingested_at DESC, batch_id DESC, (close_time IS NOT NULL)::INT + (open IS NOT NULL)::INT + (high IS NOT NULL)::INT + (low IS NOT NULL)::INT + (close IS NOT NULL)::INT + (volume IS NOT NULL)::INT + (quote_asset_volume IS NOT NULL)::INT + (number_of_trades IS NOT NULL)::INT + (taker_buy_base_volume IS NOT NULL)::INT + (taker_buy_quote_volume IS NOT NULL)::INT DESC, close_time DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, quote_asset_volume DESC NULLS LAST, number_of_trades DESC NULLS LAST, taker_buy_base_volume DESC NULLS LAST, taker_buy_quote_volume DESC NULLS LAST) = 1
),
stored AS (
    SELECT DISTINCT open_time, close_time, symbol, "interval", open, high, low, close, volume, quote_asset_volume,
        number_of_trades, taker_buy_base_volume, taker_buy_quote_volume FROM stored_klines
),
diffed AS (
    SELECT s.symbol, s."interval", s.open_time, s.volume AS stored_volume, l.volume AS incoming_volume,
        l.volume - s.volume AS volume_delta,
        list_filter([
            CASE WHEN s.close_time IS DISTINCT FROM l.close_time THEN 'close_time' END,
            CASE WHEN s.open IS DISTINCT FROM l.open THEN 'open' END,
            CASE WHEN s.high IS DISTINCT FROM l.high THEN 'high' END,
            CASE WHEN s.low IS DISTINCT FROM l.low THEN 'low' END,
            CASE WHEN s.close IS DISTINCT FROM l.close THEN 'close' END,
            CASE WHEN s.volume IS DISTINCT FROM l.volume THEN 'volume' END,
            CASE WHEN s.quote_asset_volume IS DISTINCT FROM l.quote_asset_volume THEN 'quote_asset_volume' END,
            CASE WHEN s.number_of_trades IS DISTINCT FROM l.number_of_trades THEN 'number_of_trades' END,
            CASE WHEN s.taker_buy_base_volume IS DISTINCT FROM l.taker_buy_base_volume THEN 'taker_buy_base_volume' END,
            CASE WHEN s.taker_buy_quote_volume IS DISTINCT FROM l.taker_buy_quote_volume THEN 'taker_buy_quote_volume' END
        ], lambda x: x IS NOT NULL) AS changed_columns
    FROM stored s JOIN latest l ON s.symbol = l.symbol AND s."interval" = l."interval" AND s.open_time = l.open_time
)
SELECT * FROM diffed WHERE len(changed_columns) > 0
