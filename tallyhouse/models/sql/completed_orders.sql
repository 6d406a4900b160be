-- The clean orders that count as revenue.
SELECT * FROM ${latest_orders} WHERE status IN ('confirmed', 'shipped', 'delivered')
