WITH {elements}
SELECT d.request_id, d.fetch_id, d.row_index, d.open_time, d.close_time, d.symbol, d."interval", d.open, d.high,
    d.low, d.close, d.volume, d.quote_asset_volume, d.number_of_trades, d.taker_buy_base_volume,
    d.taker_buy_quote_volume
FROM decoded d JOIN usable u ON u.fetch_id = d.fetch_id
WHERE u.reason IS NULL
