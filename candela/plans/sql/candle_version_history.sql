WITH incoming AS (SELECT batch_id AS grp, * FROM kline_batches), {checks}, {merge},
stored AS (
    SELECT * FROM stored_klines
    QUALIFY row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY volume DESC NULLS LAST,
        (quote_asset_volume IS NOT NULL)::INT + (number_of_trades IS NOT NULL)::INT + (taker_buy_base_volume IS NOT NULL)::INT + (taker_buy_quote_volume IS NOT NULL)::INT DESC,
        close_time DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST,
        quote_asset_volume DESC NULLS LAST, number_of_trades DESC NULLS LAST, taker_buy_base_volume DESC NULLS LAST, taker_buy_quote_volume DESC NULLS LAST) = 1
),
held AS (
    SELECT NULL::TIMESTAMPTZ AS valid_from, NULL::BIGINT AS batch_id, open_time, close_time, symbol, "interval", open, high, low, close, volume,
        quote_asset_volume, number_of_trades, taker_buy_base_volume, taker_buy_quote_volume
    FROM stored
    UNION ALL
    SELECT ingested_at, batch_id, open_time, close_time, symbol, "interval", open, high, low, close, volume,
        quote_asset_volume, number_of_trades, taker_buy_base_volume, taker_buy_quote_volume
    FROM passing WHERE "interval" IS NOT NULL
),
compared AS (
    SELECT *, row_number() OVER w AS n,
        {'a': close_time, 'b': open, 'c': high, 'd': low, 'e': close, 'f': volume, 'g': quote_asset_volume, 'h': number_of_trades, 'i': taker_buy_base_volume, 'j': taker_buy_quote_volume} AS content
    FROM held WINDOW w AS (PARTITION BY symbol, "interval", open_time ORDER BY valid_from NULLS FIRST, batch_id)
),
changed AS (
    SELECT c.* FROM compared c LEFT JOIN compared p
        ON p.symbol = c.symbol AND p."interval" = c."interval" AND p.open_time = c.open_time AND p.n = c.n - 1
    WHERE p.n IS NULL OR c.content IS DISTINCT FROM p.content
)
SELECT CAST(row_number() OVER w AS INT) AS version, valid_from, lead(valid_from) OVER w AS valid_to,
    open_time, close_time, symbol, "interval", open, high, low, close, volume,
    quote_asset_volume, number_of_trades, taker_buy_base_volume, taker_buy_quote_volume
FROM changed WINDOW w AS (PARTITION BY symbol, "interval", open_time ORDER BY n)
