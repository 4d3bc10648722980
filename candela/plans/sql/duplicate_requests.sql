WITH {validated},
grouped AS (
    SELECT request_id, submitted_at,
        first_value(request_id) OVER w AS original_request_id,
        first_value(submitted_at) OVER w AS original_at
    FROM checked
    WHERE error IS NULL
    WINDOW w AS (PARTITION BY symbol, "interval", start_date, end_date, batch_size, mode, dry_run
                 ORDER BY submitted_at, request_id)
)
SELECT request_id, original_request_id,
    CAST((epoch_us(submitted_at) - epoch_us(original_at)) // 1000 AS BIGINT) AS delay_ms
FROM grouped
WHERE request_id <> original_request_id
