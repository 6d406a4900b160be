SELECT suite, split_part(suite, '_', 1) AS layer, count(*)::INT AS rule_count,
    (count(*) FILTER (failed > 0))::INT AS failed_rules, sum(failed)::BIGINT AS failed_total, sum(failed) = 0 AS success
FROM (
    SELECT 'bronze_clickstream' AS suite, failed FROM ${suite_bronze_clickstream}
    UNION ALL SELECT 'bronze_orders', failed FROM ${suite_bronze_orders}
    UNION ALL SELECT 'silver_clickstream', failed FROM ${suite_silver_clickstream}
    UNION ALL SELECT 'silver_orders', failed FROM ${suite_silver_orders}
    UNION ALL SELECT 'gold_daily_revenue', failed FROM ${suite_gold_revenue}
)
GROUP BY suite
