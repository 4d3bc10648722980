WITH daily AS (
    SELECT "interval", CAST(timezone('UTC', open_time) AS DATE) AS open_date, symbol,
        sum(quote_asset_volume) AS quote_volume
    FROM stored_klines
    WHERE quote_asset_volume IS NOT NULL
    GROUP BY ALL
)
SELECT "interval", open_date,
    CAST(row_number() OVER (PARTITION BY "interval", open_date ORDER BY quote_volume DESC, symbol) AS INTEGER) AS rank,
    symbol, quote_volume
FROM daily
QUALIFY rank <= 3
