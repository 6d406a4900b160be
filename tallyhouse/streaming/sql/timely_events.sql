-- Valid events whose own time is within three days of their arrival.
SELECT * FROM ${valid_events} WHERE arrived_at BETWEEN event_ts - INTERVAL 3 DAY AND event_ts + INTERVAL 3 DAY
