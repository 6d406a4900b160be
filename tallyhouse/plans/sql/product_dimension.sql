SELECT *,
    if(stock_qty = 0, 'out_of_stock', if(stock_qty < 10, 'low_stock', 'in_stock')) AS stock_status,
    if(rating >= 4.5, 'excellent', if(rating >= 3.5, 'good', if(rating >= 2.5, 'average', 'poor'))) AS rating_band
FROM ${stage_products}
