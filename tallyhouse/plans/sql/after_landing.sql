-- Statement $1 over the bronze tables enlarged by the messages waiting in their topics.
WITH all_events AS (SELECT * FROM bronze_clickstream UNION ALL BY NAME ${ingest_clickstream}),
all_orders AS (SELECT * FROM bronze_orders UNION ALL BY NAME ${ingest_orders})
SELECT * FROM (WITH bronze_clickstream AS (FROM all_events), bronze_orders AS (FROM all_orders) FROM ${$1})
