SELECT
    grouping(year_number) = 1 AS all_years,
    grouping(channel_name) = 1 AS all_channels,
    grouping(category) = 1 AS all_categories,
    year_number, channel_name, category,
    count(DISTINCT order_id) AS orders,
    count(*) AS order_lines,
    sum(net)::DECIMAL(28, 2) AS net_sales,
    net_sales / orders AS average_order_value
FROM product_lines
GROUP BY CUBE (year_number, channel_name, category)
HAVING count(*) > 0
