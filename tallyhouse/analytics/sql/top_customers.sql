SELECT * FROM ${best_customers(20)} ORDER BY lifetime_value DESC, user_id
