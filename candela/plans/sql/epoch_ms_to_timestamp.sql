SELECT fetch_id,
    timezone('UTC', epoch_ms(page_start_ms)) AS page_start,
    timezone('UTC', epoch_ms(page_end_ms)) AS page_end
FROM kline_pages
