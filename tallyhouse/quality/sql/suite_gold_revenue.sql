WITH gold AS ${daily_revenue}
SELECT *, failed = 0 AS success FROM (
    ${rule_key(gold, order_date)}
    UNION ALL ${rule_between(gold, gross_revenue, 0, NULL)}
    UNION ALL ${rule_between(gold, order_count, 0, NULL)}
    UNION ALL ${rule_between(gold, avg_order_value, 0, NULL)}
    UNION ALL ${rule_between(gold, unique_customers, 0, NULL)}
)
