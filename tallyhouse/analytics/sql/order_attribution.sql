WITH touches AS (
    SELECT user_id, event_id, event_ts, lower(regexp_extract(referrer, '://([^/:?#]*)', 1)) AS host
    FROM ${latest_events}
    WHERE host NOT IN ('', 'store.example')
)
SELECT order_id, o.user_id, total_amt, host AS source_host, event_id AS touch_event_id, event_ts AS touch_ts
FROM ${completed_orders} o
LEFT JOIN touches t ON t.user_id = o.user_id AND event_ts BETWEEN created_at - INTERVAL 168 HOUR AND created_at
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_ts DESC, event_id DESC) = 1
