SELECT status, count(*) AS order_count, fsum(total_amt)::DECIMAL(18, 2) AS total_revenue,
    ${rounded_ratio(total_revenue, order_count, 2)} AS avg_order_value
FROM ${latest_orders}
GROUP BY status
ORDER BY total_revenue DESC, status NULLS FIRST
