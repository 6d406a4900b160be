WITH silver AS ${latest_events}
SELECT *, failed = 0 AS success FROM (
    ${rule_key(silver, event_id)}
    UNION ALL ${rule_not_null(silver, event_ts)}
    UNION ALL ${rule_not_null(silver, session_id)}
)
