SELECT d AS date_day, year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month,
    rpad(monthname(d), 9, ' ') AS month_name, week(d)::INT AS week_of_year, dayofweek(d)::INT AS day_of_week,
    rpad(dayname(d), 9, ' ') AS day_name, day(d)::INT AS day_of_month, dayofyear(d)::INT AS day_of_year,
    day(d) = 1 AS is_first_of_month, isodow(d) > 5 AS is_weekend, make_date(year(d), month(d), 1) AS month_start,
    last_day(d) AS month_end, make_date(year(d), 3 * quarter(d) - 2, 1) AS quarter_start,
    year(d) || '-Q' || quarter(d) AS year_quarter,
    coalesce(order_count, 0) AS order_count, coalesce(gross_revenue, 0) AS gross_revenue
FROM (
    SELECT unnest(generate_series(
        least(min(order_date), DATE '2023-01-01'), greatest(max(order_date), DATE '2025-12-31'), INTERVAL 1 DAY
    ))::DATE AS d
    FROM ${revenue_mart}
)
LEFT JOIN ${revenue_mart} ON order_date = d
