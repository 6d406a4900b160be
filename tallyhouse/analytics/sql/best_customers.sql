-- The $1 buyers with the highest lifetime value.
SELECT user_id, email, customer_tier, lifetime_orders, cents AS lifetime_value,
    ${rounded_ratio(cents, lifetime_orders, 2)} AS avg_order_value, segment
FROM (SELECT *, lifetime_value::DECIMAL(18, 2) AS cents FROM ${customer_metrics})
WHERE lifetime_orders > 0
ORDER BY cents DESC, user_id
LIMIT $1
