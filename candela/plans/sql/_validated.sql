-- Shared prefix: validated requests (not a query of its own).
validated AS (
    SELECT
        request_id,
        upper(symbol) AS symbol,
        "interval",
        CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(start_date AS DATE) END AS start_date,
        CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(end_date AS DATE) END AS end_date,
        CAST(COALESCE(batch_size, 1000) AS INTEGER) AS batch_size,
        COALESCE(mode, 'upsert') AS mode,
        COALESCE(dry_run, false) AS dry_run,
        submitted_at
    FROM ingest_requests
),
checked AS (
    SELECT *,
        CASE
            WHEN "interval" IS NULL OR "interval" NOT IN ('1s','1m','3m','5m','15m','30m','1h','2h','4h','6h','8h','12h','1d','3d','1w','1M') THEN 'invalid_interval'
            WHEN batch_size NOT BETWEEN 1 AND 1000 THEN 'invalid_batch_size'
            WHEN start_date IS NULL OR end_date IS NULL THEN 'invalid_date'
            WHEN end_date < start_date THEN 'reversed_range'
        END AS error
    FROM validated
),
bounded AS (
    SELECT *,
        CAST(start_date - DATE '1970-01-01' AS BIGINT) * 86400000 AS start_ms,
        CAST(end_date - DATE '1970-01-01' AS BIGINT) * 86400000 + 86399000 AS end_ms,
        CASE "interval"
            WHEN '1s' THEN 1000 WHEN '1m' THEN 60000 WHEN '3m' THEN 180000 WHEN '5m' THEN 300000
            WHEN '15m' THEN 900000 WHEN '30m' THEN 1800000 WHEN '1h' THEN 3600000 WHEN '2h' THEN 7200000
            WHEN '4h' THEN 14400000 WHEN '6h' THEN 21600000 WHEN '8h' THEN 28800000 WHEN '12h' THEN 43200000
            WHEN '1d' THEN 86400000 WHEN '3d' THEN 259200000 WHEN '1w' THEN 604800000 WHEN '1M' THEN 2419200000
        END::BIGINT * batch_size AS step
    FROM checked
    WHERE error IS NULL
),
planned AS (
    SELECT request_id, symbol, "interval", start_ms, end_ms, batch_size, step,
        CAST((p - start_ms) // step AS INTEGER) AS page_no,
        p AS page_start_ms,
        least(p + step - 1, end_ms) AS page_end_ms,
        batch_size AS page_limit
    FROM bounded, unnest(generate_series(start_ms, end_ms, step)) AS g(p)
),
last_attempt AS (
    SELECT request_id, page_start_ms,
        arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id,
        CAST(count(*) AS INTEGER) AS attempts
    FROM kline_pages
    GROUP BY request_id, page_start_ms
),
responses AS (
    SELECT pl.request_id, pl.page_no, pl.page_start_ms, pl.page_end_ms,
        la.fetch_id, kp.status, kp.retry_after, kp.body, COALESCE(la.attempts, 0) AS attempts,
        kp.symbol AS page_symbol, kp."interval" AS page_interval
    FROM planned pl
    LEFT JOIN last_attempt la USING (request_id, page_start_ms)
    LEFT JOIN kline_pages kp ON kp.fetch_id = la.fetch_id
)
