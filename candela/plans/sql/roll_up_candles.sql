WITH one AS (
    SELECT *, epoch_ms(open_time) // 3600000 * 3600000 AS hour_ms,
        CASE "interval" WHEN '1s' THEN 1000 WHEN '1m' THEN 60000 WHEN '3m' THEN 180000 WHEN '5m' THEN 300000 WHEN '15m' THEN 900000 ELSE 1800000 END AS width
    FROM stored_klines
    WHERE "interval" IN ('1s', '1m', '3m', '5m', '15m', '30m')
    QUALIFY row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY volume DESC NULLS LAST,
        (quote_asset_volume IS NOT NULL)::INT + (number_of_trades IS NOT NULL)::INT + (taker_buy_base_volume IS NOT NULL)::INT + (taker_buy_quote_volume IS NOT NULL)::INT DESC,
        close_time DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST,
        quote_asset_volume DESC NULLS LAST, number_of_trades DESC NULLS LAST, taker_buy_base_volume DESC NULLS LAST, taker_buy_quote_volume DESC NULLS LAST) = 1
)
SELECT symbol, "interval" AS source_interval,
    timezone('UTC', epoch_ms(hour_ms)) AS open_time,
    timezone('UTC', epoch_ms(hour_ms + 3599999)) AS close_time,
    arg_min(open, open_time) AS open, max(high) AS high, min(low) AS low, arg_max(close, open_time) AS close,
    sum(volume) AS volume, sum(quote_asset_volume) AS quote_asset_volume, CAST(sum(number_of_trades) AS BIGINT) AS number_of_trades,
    sum(taker_buy_base_volume) AS taker_buy_base_volume, sum(taker_buy_quote_volume) AS taker_buy_quote_volume,
    count(*) AS candles,
    count(*) FILTER (WHERE epoch_ms(open_time) % width = 0) = 3600000 // width AS complete
FROM one
GROUP BY symbol, "interval", hour_ms, width
