SELECT order_date, count(*) AS order_count, sum(total_amt)::DECIMAL(18, 2) AS gross_revenue,
    ${rounded_ratio(sum(total_amt), count(*), 2)} AS avg_order_value, count(DISTINCT user_id) AS unique_customers,
    coalesce(sum(total_amt) FILTER (NOT is_completed), 0)::DECIMAL(18, 2) AS cancelled_revenue
FROM ${order_facts}
GROUP BY order_date
