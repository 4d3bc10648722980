WITH {validated}
SELECT request_id,
    count(*) AS planned_pages,
    count(*) FILTER (WHERE attempts > 0) AS fetched_pages,
    count(*) FILTER (WHERE attempts = 0) AS missing_pages,
    count(*) FILTER (WHERE attempts > 1) AS retried_pages,
    CAST(sum(attempts) AS BIGINT) AS attempts,
    count(*) FILTER (WHERE status = 200) AS ok_pages
FROM responses
GROUP BY request_id
