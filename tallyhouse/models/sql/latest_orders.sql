-- The newest valid version of each order.
SELECT * FROM (
    SELECT * REPLACE (
        ${label(status)} AS status,
        ${read_time(created_at)} AS created_at, ${read_time(updated_at)} AS updated_at,
        ${read_time(shipped_at)} AS shipped_at, ${read_time(delivered_at)} AS delivered_at
    )
    FROM bronze_orders
    WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND total_amt > 0 AND isfinite(total_amt)
)
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, arrived_at DESC, msg_offset DESC, msg_partition DESC
) = 1
