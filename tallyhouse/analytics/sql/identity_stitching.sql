WITH RECURSIVE sightings AS (
    SELECT DISTINCT anonymous_id, user_id FROM ${latest_events} WHERE anonymous_id IS NOT NULL
),
sharing AS (
    SELECT DISTINCT a.user_id, b.user_id AS other FROM sightings a JOIN sightings b USING (anonymous_id)
    WHERE a.user_id IS NOT NULL AND b.user_id IS NOT NULL
),
reach AS (
    SELECT * FROM sharing
    UNION
    SELECT reach.user_id, sharing.other FROM reach JOIN sharing ON sharing.user_id = reach.other
),
identities AS (SELECT user_id, min(other) AS identity_id FROM reach GROUP BY ALL),
placed AS (SELECT * FROM sightings JOIN identities USING (user_id)),
sizes AS (
    SELECT identity_id, count(DISTINCT user_id) AS users, count(DISTINCT anonymous_id) AS browsers
    FROM placed
    GROUP BY ALL
)
SELECT DISTINCT anonymous_id, identity_id, coalesce(users, 0) AS user_count, coalesce(browsers, 1) AS browser_count
FROM sightings LEFT JOIN placed USING (anonymous_id) LEFT JOIN sizes USING (identity_id)
