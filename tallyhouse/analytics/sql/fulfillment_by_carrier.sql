SELECT carrier, date_trunc('month', created_at)::DATE AS order_month, count(*) AS delivered_orders,
    avg(days) AS avg_days,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days,
    max(days) AS max_days
FROM (SELECT *, (epoch_us(delivered_at) - epoch_us(created_at)) / 86400e6 AS days FROM ${stage_orders})
WHERE days >= 0
GROUP BY carrier, order_month
