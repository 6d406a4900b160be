SELECT event_id, session_id, user_id, event_type, ${label(device)} AS device, event_ts, arrived_at,
    event_ts::DATE AS date_partition
FROM ${valid_events}
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, msg_offset, msg_partition) = 1
