SELECT period, date_trunc(period, created_at)::DATE AS period_start, count(*) AS order_count,
    fsum(total_amt) AS gross_revenue, favg(total_amt) AS avg_order_value, count(DISTINCT user_id) AS unique_customers
FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS period FROM ${completed_orders})
WHERE created_at IS NOT NULL
GROUP BY ALL
