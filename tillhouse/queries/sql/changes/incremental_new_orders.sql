SELECT o.order_id, o.order_date, o.channel,
    count(order_item_id) AS order_lines,
    coalesce(sum(net), 0)::DECIMAL(28, 2) AS net_sales,
    coalesce(o.order_date < TIMESTAMP '2026-01-01', false) AS is_late
FROM orders_in o LEFT JOIN current_lines l USING (order_id)
WHERE o.order_id NOT IN (SELECT order_id FROM src_orders)
GROUP BY ALL
