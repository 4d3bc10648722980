-- Shared prefix: the elements of status-200 JSON-array bodies, with the
-- reason each is rejected (null when it decodes).
arrays AS (
    SELECT *,
        CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS is_array
    FROM kline_pages
),
elements AS (
    SELECT a.fetch_id, a.request_id, a.symbol, a."interval", a.page_start_ms, a.fetched_at,
        CAST(r.i AS INTEGER) AS row_index, a.body->(r.i) AS e
    FROM arrays a,
        range(CAST(json_array_length(CASE WHEN a.is_array AND a.status = 200 THEN a.body ELSE '[]' END) AS BIGINT)) r(i)
),
vals AS (
    SELECT *,
        CASE WHEN json_type(e) = 'ARRAY' THEN json_array_length(e) ELSE 0 END AS width,
        e->>0 AS v0, e->>1 AS v1, e->>2 AS v2, e->>3 AS v3, e->>4 AS v4, e->>5 AS v5,
        e->>6 AS v6, e->>7 AS v7, e->>8 AS v8, e->>9 AS v9, e->>10 AS v10
    FROM elements
),
judged AS (
    SELECT *,
        CASE
            WHEN width < 11 THEN 'short_row'
            WHEN NOT (
                COALESCE(regexp_full_match(v0, '[+-]?[0-9]+(\.0*)?'), false)
                AND COALESCE(regexp_full_match(v6, '[+-]?[0-9]+(\.0*)?'), false)
                AND COALESCE(regexp_full_match(v8, '[+-]?[0-9]+(\.0*)?'), false)
                AND COALESCE(regexp_full_match(v1, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
                AND COALESCE(regexp_full_match(v2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
                AND COALESCE(regexp_full_match(v3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
                AND COALESCE(regexp_full_match(v4, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
                AND COALESCE(regexp_full_match(v5, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
                AND COALESCE(regexp_full_match(v7, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
                AND COALESCE(regexp_full_match(v9, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
                AND COALESCE(regexp_full_match(v10, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
            ) THEN 'not_number'
            WHEN NOT COALESCE(TRY_CAST(v8 AS DECIMAL(38,0)) BETWEEN -2147483648 AND 2147483647, false) THEN 'trades_out_of_range'
        END AS reason
    FROM vals
),
decoded AS (
    SELECT fetch_id, request_id, page_start_ms, row_index,
        timezone('UTC', epoch_ms(CAST(TRY_CAST(v0 AS DECIMAL(38,0)) AS BIGINT))) AS open_time,
        timezone('UTC', epoch_ms(CAST(TRY_CAST(v6 AS DECIMAL(38,0)) AS BIGINT))) AS close_time,
        symbol, "interval",
        TRY_CAST(v1 AS DOUBLE) AS open, TRY_CAST(v2 AS DOUBLE) AS high, TRY_CAST(v3 AS DOUBLE) AS low,
        TRY_CAST(v4 AS DOUBLE) AS close, TRY_CAST(v5 AS DOUBLE) AS volume,
        TRY_CAST(v7 AS DOUBLE) AS quote_asset_volume,
        CAST(TRY_CAST(v8 AS DECIMAL(38,0)) AS INTEGER) AS number_of_trades,
        TRY_CAST(v9 AS DOUBLE) AS taker_buy_base_volume, TRY_CAST(v10 AS DOUBLE) AS taker_buy_quote_volume
    FROM judged
    WHERE reason IS NULL
),
last_of_page AS (
    SELECT request_id, page_start_ms, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id
    FROM kline_pages
    GROUP BY request_id, page_start_ms
),
usable AS (
    SELECT l.fetch_id, a.status,
        CASE
            WHEN a.status = 429 THEN 'rate_limited'
            WHEN a.status <> 200 THEN 'error'
            WHEN NOT a.is_array THEN 'malformed'
            WHEN EXISTS (SELECT 1 FROM judged j WHERE j.fetch_id = l.fetch_id AND j.reason IS NOT NULL) THEN 'malformed'
        END AS reason
    FROM last_of_page l JOIN arrays a ON a.fetch_id = l.fetch_id
)
