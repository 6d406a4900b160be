SELECT order_id, user_id FROM ${stage_orders} WHERE user_id NOT IN (SELECT user_id FROM ${stage_users})
