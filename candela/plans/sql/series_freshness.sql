-- Per stored series: the lag of its newest candle behind the newest of its interval.
WITH newest AS (
    SELECT symbol, "interval", max(open_time) AS last_open_time FROM stored_klines GROUP BY ALL
),
compared AS (
    SELECT *, max(last_open_time) OVER (PARTITION BY "interval") AS newest_open_time FROM newest
)
SELECT symbol, "interval", last_open_time, newest_open_time,
    CAST((epoch_us(newest_open_time) - epoch_us(last_open_time)) // 1000 AS BIGINT) AS lag_ms
FROM compared
