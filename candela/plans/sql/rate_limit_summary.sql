WITH limited AS (
    SELECT request_id, page_start_ms, fetched_at,
        COALESCE(CASE WHEN regexp_full_match(retry_after, '\s*[0-9]+\s*') THEN TRY_CAST(trim(retry_after) AS BIGINT) END, 60) AS wait
    FROM kline_pages
    WHERE status = 429
),
pages AS (
    SELECT l.request_id, l.page_start_ms, count(*) AS n, sum(l.wait) AS wait, max(l.fetched_at) AS last_limit
    FROM limited l
    GROUP BY l.request_id, l.page_start_ms
),
judged AS (
    SELECT p.*,
        EXISTS (SELECT 1 FROM kline_pages k
                WHERE k.request_id = p.request_id AND k.page_start_ms = p.page_start_ms
                  AND k.status = 200 AND k.fetched_at > p.last_limit) AS ok_later
    FROM pages p
)
SELECT request_id, CAST(sum(n) AS BIGINT) AS rate_limited, CAST(sum(wait) AS BIGINT) AS wait_seconds,
    bool_and(ok_later) AS recovered
FROM judged
GROUP BY request_id
