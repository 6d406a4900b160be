WITH staged_orders AS ${stage_orders}, staged_users AS ${stage_users}, staged_products AS ${stage_products},
revenue AS ${revenue_mart}, funnel AS ${funnel_mart},
customers AS ${customer_dimension}, products AS ${product_dimension}
SELECT *, failed = 0 AS success FROM (
    SELECT 'db_orders' AS table_name, * FROM (
        ${rule_key(db_orders, order_id)}
        UNION ALL ${rule_not_null(db_orders, user_id)}
        UNION ALL ${rule_not_null(db_orders, total_amt)}
    )
    UNION ALL SELECT 'bronze_clickstream', * FROM ${rule_key(bronze_clickstream, event_id)}
    UNION ALL SELECT 'db_users', * FROM (${rule_key(db_users, user_id)} UNION ALL ${rule_not_null(db_users, email)})
    UNION ALL SELECT 'db_products', * FROM ${rule_key(db_products, product_id)}
    UNION ALL SELECT 'stage_orders', * FROM (
        ${rule_key(staged_orders, order_id)}
        UNION ALL ${rule_not_null(staged_orders, user_id)}
        UNION ALL ${rule_not_null(staged_orders, total_amt)}
        UNION ALL ${rule_in_set(staged_orders, status, pending confirmed shipped delivered cancelled returned)}
    )
    UNION ALL SELECT 'stage_users', * FROM (
        ${rule_key(staged_users, user_id)} UNION ALL ${rule_key(staged_users, email)}
    )
    UNION ALL SELECT 'stage_products', * FROM (
        ${rule_key(staged_products, product_id)} UNION ALL ${rule_not_null(staged_products, price)}
    )
    UNION ALL SELECT 'revenue_mart', * FROM (
        ${rule_key(revenue, order_date)} UNION ALL ${rule_not_null(revenue, gross_revenue)}
    )
    UNION ALL SELECT 'funnel_mart', * FROM ${rule_key(funnel, session_date)}
    UNION ALL SELECT 'customer_dimension', * FROM ${rule_key(customers, user_id)}
    UNION ALL SELECT 'product_dimension', * FROM ${rule_key(products, product_id)}
)
