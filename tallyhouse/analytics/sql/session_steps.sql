-- Clean events that have a session, with normalised types and their position in it.
SELECT *, ${label(event_type)} AS kind, ${label(page_type)} AS page_kind,
    row_number() OVER (PARTITION BY session_id ORDER BY event_ts, event_id) AS step
FROM ${latest_events}
WHERE session_id IS NOT NULL
