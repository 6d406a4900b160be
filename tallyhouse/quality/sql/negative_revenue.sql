SELECT count(*) AS evaluated, count(*) FILTER (gross_revenue < 0) AS failed, min(gross_revenue) AS lowest_revenue,
    failed = 0 AS success
FROM ${revenue_mart}
