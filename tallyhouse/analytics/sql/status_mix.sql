SELECT status, order_count, total_revenue AS revenue, (rank() OVER (ORDER BY order_count DESC))::INT AS count_rank
FROM ${revenue_by_status}
ORDER BY count_rank, status NULLS FIRST
