SELECT DISTINCT 'bronze_clickstream' AS source_table, msg_partition, msg_offset, event_id AS record_id, CASE
    WHEN event_id IS NULL THEN 'missing_id'
    WHEN event_type IS NULL THEN 'missing_type'
    WHEN ${read_time("timestamp")} IS NULL THEN 'bad_time'
    ELSE 'superseded'
END AS reason
FROM bronze_clickstream ANTI JOIN ${latest_events} USING (msg_partition, msg_offset)
UNION ALL
SELECT DISTINCT 'bronze_orders', msg_partition, msg_offset, order_id, CASE
    WHEN order_id IS NULL THEN 'missing_id'
    WHEN user_id IS NULL THEN 'missing_user'
    WHEN (total_amt > 0 AND isfinite(total_amt)) IS NOT TRUE THEN 'bad_total'
    ELSE 'superseded'
END
FROM bronze_orders ANTI JOIN ${latest_orders} USING (msg_partition, msg_offset)
