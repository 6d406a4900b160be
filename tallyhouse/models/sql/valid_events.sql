-- Landed events that have an id, a type and a readable time, with all their copies.
SELECT * FROM (SELECT *, ${read_time("timestamp")} AS event_ts FROM bronze_clickstream)
WHERE event_id IS NOT NULL AND event_type IS NOT NULL AND event_ts IS NOT NULL
