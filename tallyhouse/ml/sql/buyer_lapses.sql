-- The buyers that the churn model must score, and whether each lapsed.
SELECT user_id, count(*) FILTER (created_at < DATE '2025-06-01') AS prior_orders,
    count(*) FILTER (created_at >= DATE '2025-06-01' AND created_at < DATE '2025-07-01') = 0 AS lapsed
FROM ${completed_orders}
GROUP BY user_id
HAVING prior_orders > 0
