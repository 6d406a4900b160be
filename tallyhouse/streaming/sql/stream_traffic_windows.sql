SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, event_type, count(*) AS event_count
FROM (
    SELECT event_type, time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM (SELECT DISTINCT event_id, ${label(event_type)} AS event_type, event_ts FROM ${timely_events})
)
GROUP BY ALL
