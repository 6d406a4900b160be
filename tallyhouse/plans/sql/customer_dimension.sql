WITH durations AS (
    SELECT user_id, sum(epoch_us(session_end) - epoch_us(session_start)) AS micros, count(session_start) AS timed
    FROM ${session_facts}
    GROUP BY user_id
)
SELECT user_id, email, segment, acquisition_channel, created_at AS customer_since, total_orders, lifetime_value,
    coalesce(${rounded_ratio(lifetime_value, total_orders, 2)}, 0) AS avg_order_value,
    first_order_at, last_order_at, total_sessions,
    ${rounded_ratio(micros, timed * 60000000, 2)} AS avg_session_min,
    ${customer_tier(lifetime_value)} AS customer_tier,
    CASE
        WHEN last_order_at IS NULL THEN 'never_purchased'
        WHEN last_order_at >= DATE '2025-07-01' - 30 THEN 'active'
        WHEN last_order_at >= DATE '2025-07-01' - 90 THEN 'at_risk'
        ELSE 'churned'
    END AS rfm_status
FROM ${user_activity} LEFT JOIN durations USING (user_id)
