SELECT event_id, session_id, user_id, anonymous_id, ${label(event_type)} AS event_type,
    ${label(page_type)} AS page_type, url, referrer, ${label(device)} AS device, browser, os,
    ${read_time("timestamp")} AS event_ts
FROM bronze_clickstream
WHERE event_id IS NOT NULL AND session_id IS NOT NULL AND "timestamp" IS NOT NULL
