WITH steps AS (
    SELECT session_id, kind, TRY_CAST(CASE
        WHEN kind = 'page_view' THEN regexp_extract(url, '^https://store\.example/product/([0-9]+)([?#]|$)', 1)
        WHEN kind IN ('add_to_cart', 'purchase') THEN regexp_extract(properties['product_id'], '^[0-9]+$')
    END AS BIGINT) AS product_id
    FROM (SELECT *, ${label(event_type)} AS kind FROM ${latest_events})
),
visits AS (
    SELECT product_id, list(DISTINCT kind) AS kinds
    FROM steps
    WHERE session_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY product_id, session_id
)
SELECT product_id, count(*) FILTER ('page_view' IN kinds) AS viewed_sessions,
    count(*) FILTER ('add_to_cart' IN kinds) AS cart_sessions,
    count(*) FILTER ('purchase' IN kinds) AS purchase_sessions, count(*) FILTER (len(kinds) = 3) AS all_steps_sessions,
    cart_sessions / nullif(viewed_sessions, 0) AS cart_rate,
    purchase_sessions / nullif(viewed_sessions, 0) AS conversion_rate
FROM visits
GROUP BY product_id
