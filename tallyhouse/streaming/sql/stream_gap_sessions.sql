WITH counted AS (SELECT DISTINCT anonymous_id, event_id, event_ts FROM ${timely_events})
SELECT anonymous_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS event_count
FROM ${numbered_by_gap(counted)}
GROUP BY anonymous_id, session_no
