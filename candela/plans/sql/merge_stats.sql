WITH incoming AS (SELECT batch_id AS grp, * FROM kline_batches), {checks}, {merge},
matched AS (
    SELECT (t.close_time IS NOT DISTINCT FROM s.close_time AND t.open IS NOT DISTINCT FROM s.open
        AND t.high IS NOT DISTINCT FROM s.high AND t.low IS NOT DISTINCT FROM s.low
        AND t.close IS NOT DISTINCT FROM s.close AND t.volume IS NOT DISTINCT FROM s.volume
        AND t.quote_asset_volume IS NOT DISTINCT FROM s.quote_asset_volume
        AND t.number_of_trades IS NOT DISTINCT FROM s.number_of_trades
        AND t.taker_buy_base_volume IS NOT DISTINCT FROM s.taker_buy_base_volume
        AND t.taker_buy_quote_volume IS NOT DISTINCT FROM s.taker_buy_quote_volume) AS same
    FROM target t JOIN source s ON s.symbol = t.symbol AND s."interval" = t."interval" AND s.open_time = t.open_time
)
SELECT
    (SELECT count(*) FROM matched WHERE NOT same) AS updated_rows,
    (SELECT count(*) FROM matched WHERE same) AS unchanged_rows,
    (SELECT count(*) FROM source s WHERE NOT EXISTS (SELECT 1 FROM target t
        WHERE s.symbol = t.symbol AND s."interval" = t."interval" AND s.open_time = t.open_time)) AS inserted_rows,
    (SELECT count(*) FROM target t WHERE NOT EXISTS (SELECT 1 FROM source s
        WHERE s.symbol = t.symbol AND s."interval" = t."interval" AND s.open_time = t.open_time)) AS kept_rows,
    (SELECT count(*) FROM merged) AS total_after
