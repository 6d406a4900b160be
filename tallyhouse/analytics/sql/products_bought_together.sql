WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets, count(DISTINCT order_id) OVER () AS n
    FROM (
        SELECT DISTINCT order_id, product_id FROM ${unnested_orders}
        WHERE status IN ('confirmed', 'shipped', 'delivered') AND product_id IS NOT NULL
    )
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
    a.baskets AS orders_a, b.baskets AS orders_b, count(*) * a.n / (a.baskets * b.baskets) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets, a.n
HAVING count(*) >= 3
