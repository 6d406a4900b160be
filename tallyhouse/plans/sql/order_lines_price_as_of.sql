SELECT order_id, line_no, l.product_id, created_at, unit_price, version_no, price AS list_price,
    (unit_price::DECIMAL(18, 2) - price)::DECIMAL(18, 2) AS price_gap
FROM ${unnested_orders} l
LEFT JOIN ${scd2_snapshot} h ON h.product_id = l.product_id
    AND created_at >= coalesce(valid_from, '-infinity') AND created_at < coalesce(valid_to, 'infinity')
