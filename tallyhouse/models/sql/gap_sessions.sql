WITH clean AS ${latest_events}
SELECT anonymous_id, session_no, min(event_ts) AS session_start, max(event_ts) AS session_end,
    count(*) AS event_count, bool_or(event_type = 'purchase') AS converted
FROM ${numbered_by_gap(clean)}
GROUP BY anonymous_id, session_no
