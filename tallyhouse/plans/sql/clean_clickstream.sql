SELECT event_id, session_id, user_id, anonymous_id, event_type, page_type, url, referrer, device, browser, os,
    ip_address, event_ts, cardinality(properties)::INT AS property_count, arrived_at, event_ts::DATE AS date_partition
FROM ${latest_events}
