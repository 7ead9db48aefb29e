SELECT
    year_number,
    month_number,
    row_number() OVER (
        PARTITION BY year_number, month_number
        ORDER BY sum(net) DESC NULLS LAST, category NULLS LAST
    )::INT AS sales_rank,
    category,
    sum(net)::DECIMAL(28, 2) AS net_sales
FROM product_lines WHERE order_date IS NOT NULL
GROUP BY year_number, month_number, category
QUALIFY sales_rank <= 5
