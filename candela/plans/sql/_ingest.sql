-- Shared prefix (after {validated} and {elements}): the judgement of every
-- request and the candles of requests that decode.
page_state AS (
    SELECT request_id,
        count(*) FILTER (WHERE fetch_id IS NULL) AS missing,
        count(*) FILTER (WHERE fetch_id IS NOT NULL AND NOT (status = 200
            AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false))) AS bad
    FROM responses
    GROUP BY request_id
),
element_state AS (
    SELECT r.request_id,
        count(*) FILTER (WHERE j.reason IS NOT NULL) AS rejected,
        count(*) FILTER (WHERE j.reason IS NULL) AS ok_rows
    FROM responses r JOIN judged j ON j.fetch_id = r.fetch_id
    GROUP BY r.request_id
),
request_state AS (
    SELECT c.request_id, c.mode, c.dry_run, c.error, c.submitted_at,
        c.error IS NULL AND COALESCE(p.missing, 0) = 0 AND COALESCE(p.bad, 0) = 0
            AND COALESCE(e.rejected, 0) = 0 AS decoded_ok,
        COALESCE(e.ok_rows, 0) AS ok_rows
    FROM checked c
    LEFT JOIN page_state p ON p.request_id = c.request_id
    LEFT JOIN element_state e ON e.request_id = c.request_id
),
request_candles AS (
    SELECT r.request_id, r.page_no, d.*  EXCLUDE (request_id, page_start_ms)
    FROM responses r
    JOIN decoded d ON d.fetch_id = r.fetch_id
    JOIN request_state s ON s.request_id = r.request_id
    WHERE s.decoded_ok AND s.ok_rows > 0
),
incoming AS (SELECT request_id AS grp, * FROM request_candles)
