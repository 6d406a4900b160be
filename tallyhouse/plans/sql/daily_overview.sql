-- The two daily gold tables side by side.
SELECT coalesce(order_date, date_partition) AS day, order_count, gross_revenue, unique_customers,
    total_sessions, sessions_with_cart, converted_sessions
FROM ${daily_revenue} FULL JOIN ${conversion_funnel} ON order_date = date_partition
