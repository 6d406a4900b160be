SELECT product_id,
    first(name ORDER BY extracted_at) AS name, first(review_count ORDER BY extracted_at) AS review_count,
    last(price ORDER BY extracted_at) AS price, last(stock_qty ORDER BY extracted_at) AS stock_qty,
    last(updated_at ORDER BY extracted_at) AS updated_at
FROM product_extracts
GROUP BY product_id
