WITH sizes (model, row_count) AS (
    SELECT 'stage_clickstream', count(*) FROM ${stage_clickstream}
    UNION ALL SELECT 'stage_orders', count(*) FROM ${stage_orders}
    UNION ALL SELECT unnest(['stage_users', 'customer_dimension']), count(*) FROM ${stage_users}
    UNION ALL SELECT unnest(['stage_products', 'product_dimension', 'product_history']), count(*) FROM ${stage_products}
    UNION ALL SELECT 'revenue_mart', count(*) FROM ${revenue_mart}
    UNION ALL SELECT 'funnel_mart', count(*) FROM ${funnel_mart}
    UNION ALL SELECT 'country_codes', count(*) FROM country_codes
    UNION ALL SELECT 'date_dimension', DATE '2026-01-01' - DATE '2023-01-01'
),
tests (model, success) AS (
    SELECT table_name, success FROM ${suite_model_contracts}
    UNION ALL SELECT 'stage_orders', count(*) = 0 FROM ${orphan_orders}
    UNION ALL SELECT 'revenue_mart', success FROM ${negative_revenue}
)
SELECT model, row_count, count(success)::INT AS test_count, (count(*) FILTER (NOT success))::INT AS failed_tests
FROM sizes LEFT JOIN tests USING (model)
GROUP BY ALL
