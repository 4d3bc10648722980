WITH {validated}
SELECT request_id, symbol, "interval", start_date, end_date, batch_size, mode, dry_run,
    error IS NULL AS valid, error
FROM checked
