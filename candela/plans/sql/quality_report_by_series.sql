SELECT symbol, "interval",
    count(*) AS rows,
    count(*) FILTER (WHERE open_time IS NULL OR close_time IS NULL OR symbol IS NULL OR open IS NULL
                     OR high IS NULL OR low IS NULL OR close IS NULL) AS null_rows,
    count(*) FILTER (WHERE high < open OR high < close OR high < low OR low > open OR low > close) AS ohlc_violations,
    count(*) FILTER (WHERE open_time >= close_time) AS time_violations,
    count(*) FILTER (WHERE volume < 0) AS negative_volume,
    CAST(count(*) - count(DISTINCT open_time) - CASE WHEN count(*) FILTER (WHERE open_time IS NULL) > 0 THEN 1 ELSE 0 END AS BIGINT) AS surplus_rows
FROM kline_batches
GROUP BY symbol, "interval"
