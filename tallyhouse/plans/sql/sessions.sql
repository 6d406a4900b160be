SELECT session_id, user_id, device, browser, os,
    min(event_ts) AS session_start, max(event_ts) AS session_end,
    count(*) AS event_count, count(DISTINCT page_type) AS unique_pages,
    count(*) FILTER (event_type = 'add_to_cart') AS add_to_cart_count,
    count(*) FILTER (event_type = 'purchase') AS purchase_count,
    coalesce(string_agg(DISTINCT page_type, ',' ORDER BY page_type), '') AS pages_visited,
    session_start::DATE AS date_partition,
    date_diff('second', session_start, session_end) / 60 AS session_duration_min,
    purchase_count > 0 AS converted
FROM ${latest_events}
GROUP BY session_id, user_id, device, browser, os
