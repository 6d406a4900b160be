SELECT created_at::DATE AS order_date, count(*) AS order_count, fsum(total_amt) AS gross_revenue,
    fsum(subtotal) AS subtotal_revenue, fsum(tax_amt) AS total_tax, fsum(shipping_cost) AS total_shipping,
    favg(total_amt) AS avg_order_value, count(DISTINCT user_id) AS unique_customers
FROM ${completed_orders}
GROUP BY ALL
