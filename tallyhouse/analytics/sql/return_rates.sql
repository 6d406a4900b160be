WITH delivered_versions AS (FROM bronze_orders WHERE ${label(status)} IN ('delivered', 'returned')),
entries AS (
    SELECT order_id, status, created_at, unnest(if(len(items) > 0, [i.product_id FOR i IN items], [NULL])) AS product_id
    FROM (WITH bronze_orders AS (FROM delivered_versions) FROM ${latest_orders})
)
SELECT category, date_trunc('month', e.created_at)::DATE AS order_month, count(DISTINCT order_id) AS delivered_orders,
    count(DISTINCT order_id) FILTER (status = 'returned') AS returned_orders,
    returned_orders / delivered_orders AS return_rate
FROM entries e LEFT JOIN ${stage_products} USING (product_id)
GROUP BY category, order_month
