WITH late AS (
    SELECT "interval", (epoch_us(ingested_at) - epoch_us(close_time)) // 1000 AS lateness_ms
    FROM kline_batches
    WHERE "interval" IS NOT NULL AND close_time IS NOT NULL
)
SELECT "interval", count(*) AS rows,
    count(*) FILTER (WHERE lateness_ms < 0) AS open_on_arrival,
    count(*) FILTER (WHERE lateness_ms > 3600000) AS over_1h,
    count(*) FILTER (WHERE lateness_ms > 86400000) AS over_1d,
    CAST(max(lateness_ms) AS BIGINT) AS max_lateness_ms
FROM late
GROUP BY "interval"
