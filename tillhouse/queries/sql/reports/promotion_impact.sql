SELECT promotion_id, count(DISTINCT order_id) AS orders, count(*) AS order_lines,
    sum(quantity)::BIGINT AS units_sold,
    sum(gross)::DECIMAL(28, 2) AS gross_sales,
    sum(granted)::DECIMAL(28, 2) AS discount_amount,
    sum(net)::DECIMAL(28, 2) AS net_sales,
    discount_amount / nullif(gross_sales, 0) AS discount_rate
FROM lines GROUP BY promotion_id
