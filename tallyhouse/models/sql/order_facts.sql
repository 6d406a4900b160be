SELECT order_id, user_id, status, order_date, total_amt, payment_method, item_count, created_at,
    (status IN ('confirmed', 'shipped', 'delivered')) IS TRUE AS is_completed,
    (epoch_us(delivered_at) - epoch_us(created_at)) / 86400e6 AS fulfillment_days
FROM ${stage_orders}
