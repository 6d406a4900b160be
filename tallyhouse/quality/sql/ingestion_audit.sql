WITH deliveries AS (
    SELECT 'bronze_clickstream' AS source_table, msg_partition, msg_offset, arrived_at,
        ${read_time("timestamp")} AS sent_at
    FROM bronze_clickstream
    UNION ALL
    SELECT 'bronze_orders', msg_partition, msg_offset, arrived_at, ${read_time(updated_at)} FROM bronze_orders
),
distinct_messages AS (
    SELECT *,
        msg_offset - 1 - lag(msg_offset) OVER (PARTITION BY source_table, msg_partition ORDER BY msg_offset) AS skipped
    FROM (SELECT *, count(*) AS copies FROM deliveries GROUP BY ALL)
)
SELECT source_table, msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) AS messages, sum(copies - 1)::BIGINT AS replayed_rows,
    coalesce(sum(skipped), 0)::BIGINT AS missing_offsets, count(*) FILTER (skipped > 0) AS gap_count,
    count(*) FILTER (arrived_at > sent_at + INTERVAL 1 HOUR) AS late_hour,
    count(*) FILTER (arrived_at > sent_at + INTERVAL 72 HOUR) AS late_three_days,
    count(*) FILTER (arrived_at < sent_at - INTERVAL 1 MINUTE) AS early
FROM distinct_messages
GROUP BY ALL
