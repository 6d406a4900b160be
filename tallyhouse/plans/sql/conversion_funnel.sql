SELECT date_partition, count(session_id) AS total_sessions,
    count(*) FILTER (add_to_cart_count > 0) AS sessions_with_cart, count(*) FILTER (converted) AS converted_sessions,
    avg(session_duration_min) AS avg_session_min, avg(event_count) AS avg_events_per_session,
    sessions_with_cart / nullif(total_sessions, 0) AS cart_rate,
    converted_sessions / nullif(total_sessions, 0) AS conversion_rate
FROM ${sessions}
GROUP BY date_partition
