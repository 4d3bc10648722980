WITH {validated}, {elements}, {ingest}, {checks}, {ingest_outcome}
SELECT c.symbol, count(*) AS requests,
    count(*) FILTER (WHERE o.outcome = 'rejected') AS rejected,
    count(*) FILTER (WHERE o.outcome = 'failed') AS failed,
    count(*) FILTER (WHERE o.outcome = 'refused') AS refused,
    count(*) FILTER (WHERE o.outcome = 'dry_run') AS dry_run,
    count(*) FILTER (WHERE o.outcome = 'written') AS written,
    CAST(sum(CASE WHEN o.outcome = 'written' THEN o.candles ELSE 0 END) AS BIGINT) AS candles_written
FROM outcomes o JOIN checked c ON c.request_id = o.request_id
GROUP BY c.symbol
