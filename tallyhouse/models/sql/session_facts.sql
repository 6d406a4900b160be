SELECT session_id, user_id, device, browser,
    min(event_ts) AS session_start, max(event_ts) AS session_end,
    count(*) AS event_count, count(DISTINCT page_type) AS unique_page_types,
    count(*) FILTER (event_type = 'add_to_cart') AS add_to_cart_events,
    count(*) FILTER (event_type = 'purchase') AS purchase_events,
    count(*) FILTER (event_type = 'search') AS search_events,
    (epoch_us(session_end) - epoch_us(session_start)) / 60e6 AS session_duration_min,
    session_start::DATE AS session_date,
    purchase_events > 0 AS converted
FROM ${stage_clickstream}
GROUP BY session_id, user_id, device, browser
