SELECT *, date_diff('second', prev_event_ts, event_ts) / 60 AS time_since_prev_min
FROM (
    SELECT event_id, session_id, event_ts,
        lag(event_ts) OVER (PARTITION BY session_id ORDER BY event_ts, event_id) AS prev_event_ts
    FROM ${latest_events}
    WHERE session_id IS NOT NULL
)
