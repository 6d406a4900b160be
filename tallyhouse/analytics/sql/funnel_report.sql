SELECT * FROM ${funnel_since(DATE '2025-07-01' - 7)} ORDER BY date_partition DESC
