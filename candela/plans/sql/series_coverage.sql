WITH gridded AS (SELECT symbol, "interval", open_time FROM stored_klines), {grid}
SELECT symbol, "interval", min(open_time) AS first_open_time, max(open_time) AS last_open_time,
    CAST(max(slot) - min(slot) + 1 AS BIGINT) AS expected,
    count(DISTINCT open_time) AS present,
    count(DISTINCT open_time) / CAST(max(slot) - min(slot) + 1 AS DOUBLE) AS completeness
FROM slotted
WHERE on_grid
GROUP BY symbol, "interval"
