SELECT session_date, count(*) AS total_sessions,
    count(*) FILTER (add_to_cart_events > 0) AS sessions_with_cart, count(*) FILTER (converted) AS converted_sessions,
    ${rounded_ratio(sum(micros), count(micros) * 60000000, 2)} AS avg_session_min,
    ${rounded_ratio(sum(event_count), count(*), 2)} AS avg_events_per_session,
    ${rounded_ratio(100 * sessions_with_cart, count(*), 2)}::DECIMAL(6, 2) AS cart_rate_pct,
    ${rounded_ratio(100 * converted_sessions, count(*), 2)}::DECIMAL(6, 2) AS conversion_rate_pct
FROM (SELECT *, epoch_us(session_end) - epoch_us(session_start) AS micros FROM ${session_facts})
GROUP BY session_date
