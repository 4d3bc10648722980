WITH {validated}
SELECT request_id, symbol, "interval", page_no, page_start_ms, page_end_ms, page_limit FROM planned
