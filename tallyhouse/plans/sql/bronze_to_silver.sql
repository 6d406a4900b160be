SELECT table_name, date_partition, count(*) AS row_count, count(DISTINCT user_id) AS user_count
FROM (
    SELECT 'clickstream' AS table_name, date_partition, user_id FROM ${clean_clickstream}
    UNION ALL SELECT 'orders', date_partition, user_id FROM ${clean_orders}
    UNION ALL SELECT 'sessions', date_partition, user_id FROM ${sessions}
    UNION ALL SELECT 'users', NULL, user_id FROM ${clean_users}
)
GROUP BY ALL
