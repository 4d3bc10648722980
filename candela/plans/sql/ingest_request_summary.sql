WITH {validated}, {elements}, {ingest}, {checks}, {ingest_outcome}
SELECT request_id, outcome, mode, CAST(candles AS BIGINT) AS candles,
    CASE WHEN outcome IN ('dry_run', 'refused', 'written') THEN failed_check END AS first_failed_check,
    CAST(CASE WHEN outcome = 'written' THEN candles ELSE 0 END AS BIGINT) AS rows_written
FROM outcomes
