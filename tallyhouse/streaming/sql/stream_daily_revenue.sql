SELECT order_date, order_count, gross_revenue, unique_customers FROM ${daily_revenue}
