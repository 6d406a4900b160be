SELECT msg_partition, msg_offset, arrived_at,
    body ->> 'event_id' AS event_id, body ->> 'session_id' AS session_id, ${json_integer(body, 'user_id')} AS user_id,
    body ->> 'anonymous_id' AS anonymous_id, body ->> 'event_type' AS event_type, body ->> 'page_type' AS page_type,
    body ->> 'url' AS url, body ->> 'referrer' AS referrer, body ->> 'device' AS device, body ->> 'browser' AS browser,
    body ->> 'os' AS os, body ->> 'ip_address' AS ip_address, body ->> 'timestamp' AS "timestamp",
    CASE WHEN json_type(body, 'properties') = 'OBJECT' THEN coalesce(array_to_string(
        [concat(key, '=', body -> 'properties' ->> key) FOR key IN list_sort(json_keys(body, 'properties'))], ';'
    ), '') END AS properties_text,
    arrived_at::DATE AS date_partition
FROM (SELECT *, ${json_object(msg_value)} AS body FROM clickstream_topic)
