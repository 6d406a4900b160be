-- Daily revenue from the date $1 on, with growth over the previous row.
SELECT order_date, order_count, gross_revenue, avg_order_value, unique_customers,
    ${rounded_ratio(cents - previous, previous, 4)} AS revenue_growth
FROM (
    SELECT *, gross_revenue::DECIMAL(18, 2) AS cents, lag(cents) OVER (ORDER BY order_date) AS previous
    FROM ${daily_revenue}
    WHERE order_date >= $1
)
