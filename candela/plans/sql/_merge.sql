-- Shared prefix (after the quality checks over batches grouped by batch_id):
-- the passing source, one row per key, and the merge of it into the
-- stored table.
passing AS (
    SELECT b.* FROM kline_batches b JOIN verdict v ON v.grp = b.batch_id WHERE v.failed_check IS NULL
),
source AS (
    SELECT * FROM passing
    QUALIFY row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY ingested_at DESC, batch_id DESC, (close_time IS NOT NULL)::INT + (open IS NOT NULL)::INT + (high IS NOT NULL)::INT + (low IS NOT NULL)::INT + (close IS NOT NULL)::INT + (volume IS NOT NULL)::INT + (quote_asset_volume IS NOT NULL)::INT + (number_of_trades IS NOT NULL)::INT + (taker_buy_base_volume IS NOT NULL)::INT + (taker_buy_quote_volume IS NOT NULL)::INT DESC, close_time DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, quote_asset_volume DESC NULLS LAST, number_of_trades DESC NULLS LAST, taker_buy_base_volume DESC NULLS LAST, taker_buy_quote_volume DESC NULLS LAST) = 1
),
target AS (SELECT * FROM stored_klines),
merged_rows AS (
    SELECT t.open_time, t.close_time, t.symbol, t."interval", t.open, t.high, t.low, t.close, t.volume,
        t.quote_asset_volume, t.number_of_trades, t.taker_buy_base_volume, t.taker_buy_quote_volume
    FROM target t
    WHERE NOT EXISTS (SELECT 1 FROM source s
                      WHERE s.symbol = t.symbol AND s."interval" = t."interval" AND s.open_time = t.open_time)
    UNION ALL
    SELECT s.open_time, s.close_time, s.symbol, s."interval", s.open, s.high, s.low, s.close, s.volume,
        s.quote_asset_volume, s.number_of_trades, s.taker_buy_base_volume, s.taker_buy_quote_volume
    FROM source s JOIN target t ON s.symbol = t.symbol AND s."interval" = t."interval" AND s.open_time = t.open_time
    UNION ALL
    SELECT s.open_time, s.close_time, s.symbol, s."interval", s.open, s.high, s.low, s.close, s.volume,
        s.quote_asset_volume, s.number_of_trades, s.taker_buy_base_volume, s.taker_buy_quote_volume
    FROM source s
    WHERE NOT EXISTS (SELECT 1 FROM target t
                      WHERE s.symbol = t.symbol AND s."interval" = t."interval" AND s.open_time = t.open_time)
),
merged AS (
    SELECT *, CAST(timezone('UTC', open_time) AS DATE) AS open_date FROM merged_rows
)
