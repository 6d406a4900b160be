WITH bought AS MATERIALIZED (SELECT * FROM ${order_facts} WHERE is_completed), visits AS MATERIALIZED ${session_facts}
SELECT u.user_id, email, segment, acquisition_channel, u.created_at, buying.*, browsing.*
FROM ${stage_users} u,
LATERAL (
    SELECT count(*) AS total_orders, coalesce(sum(total_amt), 0)::DECIMAL(18, 2) AS lifetime_value,
        coalesce(avg(total_amt), 0) AS avg_order_value,
        min(b.created_at) AS first_order_at, max(b.created_at) AS last_order_at
    FROM bought b WHERE b.user_id = u.user_id
) buying,
LATERAL (
    SELECT count(*) AS total_sessions, avg(session_duration_min) AS avg_session_min
    FROM visits v WHERE v.user_id = u.user_id
) browsing
