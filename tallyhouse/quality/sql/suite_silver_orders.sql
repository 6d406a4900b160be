WITH silver AS ${latest_orders}
SELECT *, failed = 0 AS success FROM (
    ${rule_key(silver, order_id)}
    UNION ALL ${rule_not_null(silver, user_id)}
    UNION ALL ${rule_not_null(silver, created_at)}
    UNION ALL ${rule_not_null(silver, status)}
    UNION ALL ${rule_between(silver, total_amt, 0.01, NULL)}
    UNION ALL ${rule_between(silver, item_count, 1, 100)}
)
