WITH {validated}
SELECT request_id, page_no, page_start_ms, page_end_ms, fetch_id, status, retry_after, body, attempts
FROM responses
