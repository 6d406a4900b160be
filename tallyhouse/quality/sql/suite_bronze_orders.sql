SELECT *, failed = 0 AS success FROM (
    ${rule_exists(bronze_orders, order_id)}
    UNION ALL ${rule_key(bronze_orders, order_id)}
    UNION ALL ${rule_not_null(bronze_orders, user_id)}
    UNION ALL ${rule_between(bronze_orders, total_amt, 0, NULL)}
    UNION ALL ${rule_in_set(bronze_orders, status, pending confirmed shipped delivered cancelled returned)}
)
