-- The true numbers behind the visitor estimates.
SELECT period, date_trunc(period, event_ts)::DATE AS period_start, count(DISTINCT anonymous_id) AS visitors
FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM ${valid_events})
WHERE anonymous_id IS NOT NULL
GROUP BY ALL
