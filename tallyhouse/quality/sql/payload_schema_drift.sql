SELECT topic, field_name, json_type, verdict, count(*) AS messages, min(arrived_at) AS first_seen,
    max(arrived_at) AS last_seen
FROM (
    ${message_fields(clickstream_topic, bronze_clickstream)}
    UNION ALL ${message_fields(orders_topic, bronze_orders)}
    UNION ALL ${message_fields(users_topic, db_users)}
)
GROUP BY ALL
