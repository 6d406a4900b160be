WITH placed AS (
    SELECT user_id, total_amt, created_at,
        date_trunc('month', min(created_at) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM ${completed_orders}
    WHERE created_at IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM placed GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, created_at::DATE)::INT AS months_since, cohort_size,
    count(DISTINCT user_id) AS active_customers, active_customers / cohort_size AS retention, fsum(total_amt) AS revenue
FROM placed JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
