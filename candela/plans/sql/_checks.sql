-- Shared prefix: per-key counts of the five quality checks over `incoming`,
-- grouped by `grp` (a constant for whole-table checks).
per_key AS (
    SELECT grp, symbol, "interval", open_time,
        count(*) AS n,
        count(*) FILTER (WHERE open_time IS NULL) AS n_open_time,
        count(*) FILTER (WHERE close_time IS NULL) AS n_close_time,
        count(*) FILTER (WHERE symbol IS NULL) AS n_symbol,
        count(*) FILTER (WHERE open IS NULL) AS n_open,
        count(*) FILTER (WHERE high IS NULL) AS n_high,
        count(*) FILTER (WHERE low IS NULL) AS n_low,
        count(*) FILTER (WHERE close IS NULL) AS n_close,
        count(*) FILTER (WHERE high < open OR high < close OR high < low OR low > open OR low > close) AS n_ohlc,
        count(*) FILTER (WHERE open_time >= close_time) AS n_time,
        count(*) FILTER (WHERE volume < 0) AS n_volume,
        bool_or(NOT (
            open_time IS NULL OR close_time IS NULL OR symbol IS NULL OR open IS NULL OR high IS NULL
            OR low IS NULL OR close IS NULL
            OR COALESCE(high < open OR high < close OR high < low OR low > open OR low > close, false)
            OR COALESCE(open_time >= close_time, false)
            OR COALESCE(volume < 0, false)
        )) AS has_clean
    FROM incoming
    GROUP BY ALL
),
totals AS (
    SELECT grp,
        CAST(sum(n) AS BIGINT) AS total_rows,
        CAST(sum(n_open_time) AS BIGINT) AS null_open_time,
        CAST(sum(n_close_time) AS BIGINT) AS null_close_time,
        CAST(sum(n_symbol) AS BIGINT) AS null_symbol,
        CAST(sum(n_open) AS BIGINT) AS null_open,
        CAST(sum(n_high) AS BIGINT) AS null_high,
        CAST(sum(n_low) AS BIGINT) AS null_low,
        CAST(sum(n_close) AS BIGINT) AS null_close,
        CAST(sum(n_open_time + n_close_time + n_symbol + n_open + n_high + n_low + n_close) AS BIGINT) AS v1,
        CAST(sum(n_ohlc) AS BIGINT) AS v2,
        CAST(sum(n_time) AS BIGINT) AS v3,
        CAST(sum(n_volume) AS BIGINT) AS v4,
        CAST(sum(n) - count(*) AS BIGINT) AS v5,
        CAST(count(*) FILTER (WHERE has_clean) AS BIGINT) AS clean_keys
    FROM per_key
    GROUP BY grp
),
report AS (
    SELECT grp, 1 AS ordinal, 'no_nulls_in_critical_columns' AS check_name, v1 AS violations,
        CASE WHEN v1 > 0 THEN printf('%d required values are null', v1) END AS message FROM totals
    UNION ALL SELECT grp, 2, 'ohlc_consistency', v2,
        CASE WHEN v2 > 0 THEN printf('%d candles have OHLC prices outside their own high and low', v2) END FROM totals
    UNION ALL SELECT grp, 3, 'timestamps_ordered', v3,
        CASE WHEN v3 > 0 THEN printf('%d candles have a closing timestamp that is not after the opening one', v3) END FROM totals
    UNION ALL SELECT grp, 4, 'non_negative_volume', v4,
        CASE WHEN v4 > 0 THEN printf('%d candles have a volume below zero', v4) END FROM totals
    UNION ALL SELECT grp, 5, 'no_duplicate_keys', v5,
        CASE WHEN v5 > 0 THEN printf('%d surplus candles duplicate a series and opening time', v5) END FROM totals
),
verdict AS (
    SELECT grp, total_rows, clean_keys,
        CASE WHEN v1 > 0 THEN 'no_nulls_in_critical_columns' WHEN v2 > 0 THEN 'ohlc_consistency'
             WHEN v3 > 0 THEN 'timestamps_ordered' WHEN v4 > 0 THEN 'non_negative_volume'
             WHEN v5 > 0 THEN 'no_duplicate_keys' END AS failed_check
    FROM totals
)
