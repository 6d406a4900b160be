-- The funnel from the date $1 on, with rates as percentages.
SELECT date_partition, count(session_id) AS total_sessions,
    count(*) FILTER (add_to_cart_count > 0) AS sessions_with_cart, count(*) FILTER (converted) AS converted_sessions,
    ${rounded_ratio(100 * sessions_with_cart, total_sessions, 2)} AS cart_rate_pct,
    ${rounded_ratio(100 * converted_sessions, total_sessions, 2)} AS conversion_rate_pct,
    ${rounded_ratio(sum(round(session_duration_min * 60)::BIGINT), 60 * count(*), 1)} AS avg_session_min
FROM ${sessions}
WHERE date_partition >= $1
GROUP BY date_partition
