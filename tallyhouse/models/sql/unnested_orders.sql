-- One row per entry of a clean order's items.
SELECT order_id, line_no::INT AS line_no, user_id, status, created_at, item.*
FROM (SELECT *, generate_subscripts(items, 1) AS line_no, unnest(items) AS item FROM ${latest_orders})
