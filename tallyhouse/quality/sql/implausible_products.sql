SELECT *, failed = 0 AS success FROM (
    ${rule_between(db_products, price, 0.01, NULL)}
    UNION ALL ${rule_between(db_products, discount_pct, 0, 1)}
    UNION ALL ${rule_between(db_products, stock_qty, 0, NULL)}
    UNION ALL ${rule_between(db_products, rating, 1, 5)}
)
