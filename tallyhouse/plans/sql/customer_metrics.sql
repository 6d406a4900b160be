SELECT *, ${customer_tier(round(lifetime_value * 100) / 100)} AS customer_tier
FROM (
    SELECT u.*, count(order_id) AS lifetime_orders, coalesce(fsum(total_amt), 0) AS lifetime_value,
        favg(total_amt) AS avg_order_value, min(o.created_at) AS first_order_at, max(o.created_at) AS last_order_at
    FROM ${clean_users} u LEFT JOIN ${completed_orders} o ON o.user_id = u.user_id
    GROUP BY ALL
)
