-- The true counts behind the heavy URLs.
SELECT url, count(*) AS events FROM ${latest_events} WHERE url IS NOT NULL GROUP BY url
