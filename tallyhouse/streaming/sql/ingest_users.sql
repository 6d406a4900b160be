WITH changes AS (
    SELECT ${json_integer(body, 'user_id')} AS user_id, ${label(body ->> 'email')} AS email,
        body ->> 'username' AS username, body ->> 'first_name' AS first_name, body ->> 'last_name' AS last_name,
        body ->> 'phone' AS phone,
        CASE WHEN json_type(body, 'is_active') = 'BOOLEAN' THEN (body ->> 'is_active') = 'true' END AS is_active,
        ${label(body ->> 'segment')} AS segment, ${label(body ->> 'acquisition_channel')} AS acquisition_channel,
        ${read_time(body ->> 'created_at')} AS created_at, ${read_time(body ->> 'updated_at')} AS updated_at
    FROM (SELECT *, ${json_object(msg_value)} AS body FROM users_topic)
    WHERE user_id IS NOT NULL AND email IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY arrived_at DESC, msg_offset DESC, msg_partition DESC) = 1
)
SELECT * FROM changes
UNION ALL
SELECT * FROM ${clean_users} ANTI JOIN changes USING (user_id)
