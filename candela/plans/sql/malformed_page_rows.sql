WITH {elements}
SELECT fetch_id, request_id, row_index, reason, CAST(e AS VARCHAR) AS raw FROM judged WHERE reason IS NOT NULL
UNION ALL
SELECT fetch_id, request_id, CAST(NULL AS INTEGER), 'bad_body', body FROM arrays WHERE status = 200 AND NOT is_array
