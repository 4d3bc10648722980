WITH {elements}
SELECT fetch_id, row_index, open_time, close_time, symbol, "interval", open, high, low, close, volume,
    quote_asset_volume, number_of_trades, taker_buy_base_volume, taker_buy_quote_volume
FROM decoded
