SELECT channel_name, count(DISTINCT order_id) AS orders, count(*) AS order_lines,
    sum(gross)::DECIMAL(28, 2) AS gross_sales,
    sum(granted)::DECIMAL(28, 2) AS discount_amount,
    sum(net)::DECIMAL(28, 2) AS net_sales
FROM lines GROUP BY ALL
