WITH viewed AS (
    SELECT *,
        min(step) FILTER (kind = 'page_view' AND page_kind = 'product') OVER (PARTITION BY session_id) AS viewed_at
    FROM ${session_steps}
),
carted AS (
    SELECT *, min(step) FILTER (kind = 'add_to_cart' AND step > viewed_at) OVER (PARTITION BY session_id) AS carted_at
    FROM viewed
),
checked AS (
    SELECT *,
        min(step) FILTER (page_kind = 'checkout' AND step > carted_at) OVER (PARTITION BY session_id) AS checked_at
    FROM carted
)
SELECT session_date, count(*) AS total_sessions, count(viewed_at) AS viewed, count(carted_at) AS carted,
    count(checked_at) AS checked_out, count(bought_at) AS purchased
FROM (
    SELECT session_id, viewed_at, carted_at, checked_at, min(event_ts)::DATE AS session_date,
        min(step) FILTER (kind = 'purchase' AND step > checked_at) AS bought_at
    FROM checked
    GROUP BY ALL
)
GROUP BY session_date
