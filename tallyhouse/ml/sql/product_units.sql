-- The products that the forecast must cover, with their units in the four weeks before and after its cutoff.
SELECT product_id, coalesce(sum(quantity) FILTER (age BETWEEN 1 AND 28), 0)::BIGINT AS recent_units,
    coalesce(sum(quantity) FILTER (age BETWEEN -27 AND 0), 0)::BIGINT AS actual_units
FROM (SELECT *, DATE '2025-06-03' - created_at::DATE AS age FROM ${unnested_orders})
WHERE status IN ('confirmed', 'shipped', 'delivered') AND quantity > 0 AND product_id IS NOT NULL
GROUP BY product_id
HAVING max(age) > 0
