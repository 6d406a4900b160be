-- The held-out sessions that the conversion model must score, and whether each converted.
SELECT session_id, bool_or(kind = 'purchase') AS converted
FROM ${session_steps}
GROUP BY session_id
HAVING count(*) >= 3 AND NOT bool_or(kind = 'purchase' AND step <= 3) AND min(event_ts) >= DATE '2025-06-15'
