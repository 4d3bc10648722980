-- Shared prefix (after {ingest} and {checks}): one outcome row per request.
outcomes AS (
    SELECT s.request_id, s.mode, s.dry_run, s.submitted_at,
        CASE WHEN s.decoded_ok THEN s.ok_rows END AS candles,
        v.failed_check,
        CASE
            WHEN s.error IS NOT NULL THEN 'rejected'
            WHEN NOT (s.decoded_ok AND s.ok_rows > 0) THEN 'failed'
            WHEN s.dry_run THEN 'dry_run'
            WHEN v.failed_check IS NOT NULL THEN 'refused'
            ELSE 'written'
        END AS outcome
    FROM request_state s LEFT JOIN verdict v ON v.grp = s.request_id
)
