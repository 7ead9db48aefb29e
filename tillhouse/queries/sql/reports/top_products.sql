SELECT
    product_id,
    row_number() OVER (ORDER BY sum(net) DESC NULLS LAST, product_id)::INT AS sales_rank,
    product_name,
    count(DISTINCT order_id) AS orders,
    sum(quantity)::BIGINT AS units_sold,
    sum(net)::DECIMAL(28, 2) AS net_sales
FROM lines JOIN products_in USING (state, product_id)
GROUP BY product_id, product_name
QUALIFY sales_rank <= 100
