SELECT * REPLACE (${label(status)} AS status, ${label(payment_method)} AS payment_method),
    created_at::DATE AS order_date
FROM db_orders
WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND total_amt > 0
