WITH RECURSIVE visits AS (
    SELECT session_id, step, regexp_extract(url, '^[^?#]*') AS page, kind = 'purchase' AS buys
    FROM ${session_steps}
    WHERE url IS NOT NULL
),
moves AS MATERIALIZED (
    SELECT page, lead(page) OVER in_session AS next_page, lead(buys) OVER in_session AS next_buys
    FROM visits
    WINDOW in_session AS (PARTITION BY session_id ORDER BY step)
    QUALIFY NOT bool_or(buys) OVER in_session
),
chances (depth, page, moves, probability) AS (
    SELECT 0, page, count(*), 0::DOUBLE FROM moves GROUP BY page
    UNION ALL
    SELECT here.depth + 1, m.page, count(*), avg(if(next_buys, 1, coalesce(there.probability, 0)))
    FROM moves m JOIN chances here ON here.page = m.page LEFT JOIN chances there ON there.page = m.next_page
    WHERE here.depth < 10
    GROUP BY here.depth, m.page
)
SELECT page, moves, probability FROM chances WHERE depth = 10
