SELECT order_id, line_no, user_id, status, l.created_at::DATE AS order_date, l.product_id, quantity, unit_price,
    discount_amt, line_total, product_name, category, brand
FROM ${unnested_orders} l LEFT JOIN ${stage_products} p ON p.product_id = l.product_id
