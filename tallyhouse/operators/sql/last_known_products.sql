SELECT * FROM product_extracts QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY product_id)
