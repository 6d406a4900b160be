WITH purchases AS (
    SELECT DISTINCT event_id, user_id, ${read_time("timestamp")} AS event_ts
    FROM bronze_clickstream
    WHERE ${label(event_type)} = 'purchase' AND event_id IS NOT NULL AND user_id IS NOT NULL AND event_ts IS NOT NULL
),
placed AS (
    SELECT DISTINCT order_id, user_id, ${read_time(created_at)} AS created_at
    FROM bronze_orders
    WHERE order_id IS NOT NULL
)
SELECT p.*, order_id, created_at
FROM purchases p
LEFT JOIN placed o ON o.user_id = p.user_id
    AND created_at BETWEEN event_ts - INTERVAL 1 MINUTE AND event_ts + INTERVAL 5 MINUTE
