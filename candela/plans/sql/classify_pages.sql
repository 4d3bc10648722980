WITH judged AS (
    SELECT fetch_id, request_id, status, body,
        CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN CAST(json_array_length(body) AS INTEGER) END AS n
    FROM kline_pages
),
labelled AS (
    SELECT *,
        CASE
            WHEN status = 429 THEN 'rate_limited'
            WHEN status <> 200 THEN 'error'
            WHEN n IS NULL THEN 'error'
            WHEN n = 0 THEN 'empty'
            ELSE 'ok'
        END AS outcome
    FROM judged
)
SELECT fetch_id, request_id, status, outcome,
    CASE WHEN outcome IN ('ok', 'empty') THEN n END AS elements,
    CASE WHEN outcome = 'error' THEN body END AS error_body
FROM labelled
