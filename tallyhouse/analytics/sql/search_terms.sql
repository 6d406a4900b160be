WITH clean AS ${latest_events},
searches AS (
    SELECT session_id, trim(regexp_replace(lower(properties['query']), '[ \t\r\n]+', ' ', 'g'), ' ') AS term,
        properties['results_count'] = '0' AS found_nothing,
        EXISTS (
            FROM clean later
            WHERE later.session_id = s.session_id AND later.event_ts >= s.event_ts
                AND ${label(later.event_type)} = 'purchase'
        ) AS converted
    FROM clean s
    WHERE ${label(event_type)} = 'search'
)
SELECT term, count(*) AS searches, count(DISTINCT session_id) AS search_sessions,
    count(*) FILTER (found_nothing) AS zero_results, count(DISTINCT session_id) FILTER (converted) AS converted_sessions
FROM searches
WHERE term <> ''
GROUP BY term
