SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT user_id, (DATE '2025-07-01' - max(order_date))::INT AS recency_days, count(*) AS frequency,
        sum(total_amt)::DECIMAL(18, 2) AS monetary
    FROM ${order_facts}
    WHERE is_completed AND created_at IS NOT NULL
    GROUP BY user_id
)
