-- Who bought what, before the recommender's cutoff and from then on.
SELECT DISTINCT user_id, product_id, created_at < DATE '2025-06-01' AS is_past
FROM ${unnested_orders}
WHERE status IN ('confirmed', 'shipped', 'delivered') AND product_id IS NOT NULL AND created_at IS NOT NULL
