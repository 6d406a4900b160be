WITH active AS (SELECT DISTINCT event_ts::DATE AS seen, user_id FROM ${latest_events})
SELECT day, count(DISTINCT user_id) FILTER (seen = day) AS daily_users,
    count(DISTINCT user_id) FILTER (seen > day - 7) AS weekly_users, count(DISTINCT user_id) AS monthly_users
FROM (SELECT DISTINCT seen AS day FROM active) JOIN active ON seen BETWEEN day - 29 AND day
GROUP BY day
