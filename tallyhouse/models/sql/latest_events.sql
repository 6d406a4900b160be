-- The last valid delivery of each event.
SELECT * REPLACE (${label(device)} AS device, trim(browser, ' ') AS browser, trim(os, ' ') AS os)
FROM ${valid_events}
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at DESC, msg_offset DESC, msg_partition DESC) = 1
