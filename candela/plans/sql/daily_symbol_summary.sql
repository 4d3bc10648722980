WITH incoming AS (SELECT batch_id AS grp, * FROM kline_batches), {checks}, {merge}
SELECT symbol, "interval", open_date, count(*) AS candles, sum(volume) AS total_volume,
    sum(quote_asset_volume) AS total_quote_volume
FROM merged
GROUP BY ALL
