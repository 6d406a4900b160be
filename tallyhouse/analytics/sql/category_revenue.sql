SELECT ['subcategory', 'category', 'total'][1 + grouping(category) + grouping(subcategory)] AS level,
    category, subcategory, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(fsum(line_total), 0) AS revenue, count(DISTINCT order_id) AS order_count,
    count(DISTINCT user_id) AS customer_count
FROM ${unnested_orders} LEFT JOIN ${stage_products} USING (product_id)
WHERE status IN ('confirmed', 'shipped', 'delivered')
GROUP BY ROLLUP (category, subcategory)
