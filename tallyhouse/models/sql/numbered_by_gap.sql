-- The events of table $1, each with the number of its browser's session.
SELECT *, (sum(opens) OVER (PARTITION BY anonymous_id ORDER BY event_ts))::BIGINT AS session_no
FROM (
    SELECT *, CASE
        WHEN event_ts <= lag(event_ts) OVER (PARTITION BY anonymous_id ORDER BY event_ts) + INTERVAL 30 MINUTE THEN 0
        ELSE 1
    END AS opens
    FROM $1
    WHERE anonymous_id IS NOT NULL
)
