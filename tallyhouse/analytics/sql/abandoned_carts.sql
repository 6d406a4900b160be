WITH steps AS ${session_steps}
SELECT session_id, max(user_id) AS user_id, count(*) AS abandoned_adds, max(event_ts) AS last_add_at,
    sum(CASE
        WHEN regexp_full_match(properties['quantity'], '\d{1,4}')
            AND regexp_full_match(properties['price'], '\d{1,8}(\.\d{1,2})?')
        THEN properties['quantity']::INT * properties['price']::DECIMAL(18, 2)
        ELSE 0
    END)::DECIMAL(18, 2) AS cart_value
FROM steps added
WHERE kind = 'add_to_cart' AND NOT EXISTS (
    FROM steps later
    WHERE later.session_id = added.session_id AND later.kind = 'purchase' AND later.event_ts >= added.event_ts
)
GROUP BY session_id
