SELECT 'revenue' AS report, order_date AS day,
    (row_number() OVER (ORDER BY order_date DESC NULLS LAST))::INT AS recency_rank,
    order_count, gross_revenue, unique_customers
FROM ${daily_revenue} QUALIFY recency_rank <= 30
UNION ALL BY NAME
SELECT 'funnel' AS report, date_partition AS day,
    (row_number() OVER (ORDER BY date_partition DESC NULLS LAST))::INT AS recency_rank,
    total_sessions, cart_rate, conversion_rate
FROM ${conversion_funnel} QUALIFY recency_rank <= 14
