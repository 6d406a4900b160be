-- The fields of the messages in topic $1, each by its last value, judged against the columns of table $2.
WITH messages AS (SELECT arrived_at, row_number() OVER () AS number, ${json_object(msg_value)} AS body FROM $1),
fields AS (
    SELECT arrived_at, field.key AS field_name, arg_max(field.type, field.id) AS found
    FROM messages, json_each(body) field
    GROUP BY number, arrived_at, field.key
),
named AS (
    SELECT arrived_at, field_name,
        CASE WHEN found = 'VARCHAR' THEN 'string' WHEN found IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(found) END AS json_type,
        CASE WHEN column_type LIKE '%[]' THEN 'array' WHEN column_type LIKE 'MAP%' THEN 'object'
            WHEN column_type IN ('VARCHAR', 'TIMESTAMP') THEN 'string' WHEN column_type = 'BOOLEAN' THEN 'boolean'
            WHEN column_type IS NOT NULL THEN 'number' END AS expected
    FROM fields LEFT JOIN (DESCRIBE $2)
        ON column_name = field_name AND column_name NOT IN ('msg_partition', 'msg_offset', 'arrived_at')
)
SELECT '$1' AS topic, arrived_at, field_name, json_type,
    CASE WHEN expected IS NULL THEN 'undeclared' WHEN json_type IN (expected, 'null') THEN 'ok' ELSE 'wrong_type' END
        AS verdict
FROM named
UNION ALL
SELECT '$1', arrived_at, NULL, 'malformed', 'malformed' FROM messages WHERE body IS NULL
