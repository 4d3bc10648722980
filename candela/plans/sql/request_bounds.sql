WITH {validated}
SELECT request_id, symbol, "interval", start_ms, end_ms FROM bounded
