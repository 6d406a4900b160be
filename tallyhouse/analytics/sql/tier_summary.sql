SELECT customer_tier, count(*) AS customer_count, ${rounded_ratio(sum(cents), count(*), 2)} AS avg_ltv
FROM (SELECT customer_tier, lifetime_value::DECIMAL(18, 2) AS cents FROM ${customer_metrics})
GROUP BY customer_tier
ORDER BY avg_ltv DESC
