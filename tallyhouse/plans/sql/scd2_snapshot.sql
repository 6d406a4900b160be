-- Follows each product's latest version through the runs; a version ends when it closes or the next one opens.
WITH RECURSIVE runs AS (
    SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS run
    FROM (SELECT DISTINCT extracted_at FROM product_extracts)
),
seen AS (SELECT * FROM product_extracts JOIN runs USING (extracted_at) WHERE price > 0),
states (product_id, run, version_no, opened_in, changed_at, valid_from, closed_at) AS (
    SELECT product_id, run, 1, run, updated_at, updated_at, NULL::TIMESTAMP
    FROM seen QUALIFY run = min(run) OVER (PARTITION BY product_id)
    UNION ALL
    SELECT product_id, run + 1, version_no + opens::INT, if(opens, run + 1, opened_in), if(opens, offered, changed_at),
        if(opens, greatest(offered, valid_from, closed_at), valid_from),
        if(is_seen, NULL, coalesce(closed_at, greatest(run_at, valid_from)))
    FROM (
        SELECT s.*, r.extracted_at AS run_at, n.updated_at AS offered, n.product_id IS NOT NULL AS is_seen,
            (is_seen AND (s.closed_at IS NOT NULL OR offered > s.changed_at)) IS TRUE AS opens
        FROM states s
        JOIN runs r ON r.run = s.run + 1
        LEFT JOIN seen n ON n.run = r.run AND n.product_id = s.product_id
    )
),
versions AS (
    SELECT product_id, version_no, opened_in AS run, valid_from, max(closed_at) AS closed_at FROM states GROUP BY ALL
)
SELECT product_id, version_no, name AS product_name, ${label(category)} AS category, price, final_price, stock_qty,
    updated_at, valid_from,
    coalesce(closed_at, lead(valid_from) OVER (PARTITION BY product_id ORDER BY version_no)) AS valid_to
FROM versions JOIN seen USING (product_id, run)
