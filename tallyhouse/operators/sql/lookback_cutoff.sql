WITH dated (table_name, day) AS (
    SELECT 'db_orders', created_at::DATE FROM db_orders
    UNION ALL SELECT 'bronze_orders', arrived_at::DATE FROM bronze_orders
    UNION ALL SELECT 'bronze_clickstream', arrived_at::DATE FROM bronze_clickstream
    UNION ALL SELECT unnest(['db_orders', 'bronze_orders', 'bronze_clickstream']), NULL
),
cutoffs AS (
    SELECT table_name, max(day) AS latest_date, coalesce(max(day) - 3, DATE '2023-01-01') AS cutoff_date
    FROM dated
    GROUP BY table_name
)
SELECT cutoffs.*, count(*) FILTER (day >= cutoff_date) AS rows_from_cutoff
FROM cutoffs JOIN dated USING (table_name)
GROUP BY ALL
