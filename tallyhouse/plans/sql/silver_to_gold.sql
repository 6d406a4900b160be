SELECT 'daily_revenue' AS table_name, count(*) AS row_count, coalesce(sum(order_count), 0)::BIGINT AS record_total,
    fsum(gross_revenue) AS amount_total
FROM ${daily_revenue}
UNION ALL
SELECT 'conversion_funnel', count(*), coalesce(sum(total_sessions), 0)::BIGINT, NULL FROM ${conversion_funnel}
UNION ALL
SELECT 'customer_metrics', count(*), coalesce(sum(lifetime_orders), 0)::BIGINT, fsum(lifetime_value)
FROM ${customer_metrics}
