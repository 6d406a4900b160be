SELECT category, (row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id))::INT AS sales_rank,
    product_id, product_name, units, revenue, stock_status
FROM (
    SELECT product_id, coalesce(sum(quantity), 0)::BIGINT AS units,
        coalesce(fsum(line_total), 0)::DECIMAL(18, 2) AS revenue
    FROM ${unnested_orders}
    WHERE status IN ('confirmed', 'shipped', 'delivered')
    GROUP BY product_id
)
JOIN ${product_dimension} USING (product_id)
QUALIFY sales_rank <= 5
