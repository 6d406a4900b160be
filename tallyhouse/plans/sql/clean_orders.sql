SELECT order_id, user_id, status, len(items)::INT AS line_count, item_count, subtotal, shipping_cost, tax_amt,
    total_amt, payment_method, created_at, updated_at, carrier, tracking_number, shipped_at, delivered_at,
    created_at::DATE AS date_partition
FROM ${latest_orders}
