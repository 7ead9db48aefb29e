SELECT
    coalesce(c.customer_id, -1) AS customer_id,
    count(DISTINCT order_id) AS orders,
    count(*) AS order_lines,
    sum(net)::DECIMAL(28, 2) AS net_sales,
    net_sales / orders AS average_order_value,
    min(order_day) AS first_order_date,
    max(order_day) AS last_order_date
FROM lines l LEFT JOIN src_customers c ON c.customer_id = l.customer_id
GROUP BY 1
