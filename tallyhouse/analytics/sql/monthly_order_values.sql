-- The sorted values behind the quantile estimates.
SELECT date_trunc('month', created_at)::DATE AS order_month, list(total_amt ORDER BY total_amt) AS order_values
FROM ${completed_orders}
GROUP BY ALL
