SELECT product_id, sku, name AS product_name, ${label(category)} AS category, ${label(subcategory)} AS subcategory,
    * EXCLUDE (product_id, sku, name, category, subcategory)
FROM db_products
WHERE price > 0
