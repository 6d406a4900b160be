SELECT order_id, CASE
    WHEN d.order_id IS NULL THEN 'lake_only'
    WHEN l.order_id IS NULL THEN 'db_only'
    WHEN l.user_id IS DISTINCT FROM d.user_id THEN 'user_differs'
    WHEN l.total_amt::DECIMAL(18, 2) IS DISTINCT FROM d.total_amt THEN 'total_differs'
    WHEN l.status IS DISTINCT FROM d.status THEN 'status_differs'
END AS issue,
    l.user_id AS lake_user_id, d.user_id AS db_user_id, l.status AS lake_status, d.status AS db_status,
    l.total_amt::DECIMAL(18, 2) AS lake_total, d.total_amt::DECIMAL(18, 2) AS db_total
FROM ${latest_orders} l FULL JOIN ${stage_orders} d USING (order_id)
WHERE issue IS NOT NULL
