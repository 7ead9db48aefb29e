SELECT
    CASE
        WHEN grouping(category) = 1 THEN 'total'
        WHEN grouping(subcategory) = 1 THEN 'category'
        WHEN grouping(product_id) = 1 THEN 'subcategory'
        ELSE 'product'
    END AS level_name,
    category, subcategory, product_id,
    count(*) AS order_lines,
    sum(quantity)::BIGINT AS units_sold,
    sum(net)::DECIMAL(28, 2) AS net_sales
FROM product_lines
GROUP BY ROLLUP (category, subcategory, product_id)
HAVING count(*) > 0
