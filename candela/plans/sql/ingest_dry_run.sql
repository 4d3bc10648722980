WITH {validated}, {elements}, {ingest}, {checks}, {ingest_outcome}
SELECT c.request_id, CAST(o.candles AS BIGINT) AS candles, o.failed_check IS NULL AS passed,
    CAST(row_number() OVER (PARTITION BY c.request_id ORDER BY c.open_time, c.page_no, c.row_index) AS INTEGER) AS rank,
    c.symbol, c."interval", c.open_time, c.open, c.high, c.low, c.close, c.volume
FROM request_candles c JOIN outcomes o ON o.request_id = c.request_id
QUALIFY rank <= 5
