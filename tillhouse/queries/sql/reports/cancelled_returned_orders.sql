SELECT year_number, month_number,
    coalesce(payment_method, 'unknown') AS payment_method_name,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT order_id) FILTER (is_cancelled) AS cancelled_orders,
    count(DISTINCT order_id) FILTER (is_returned) AS returned_orders,
    coalesce(sum(net) FILTER (is_cancelled), 0)::DECIMAL(28, 2) AS cancelled_net,
    coalesce(sum(net) FILTER (is_returned), 0)::DECIMAL(28, 2) AS returned_net,
    (cancelled_orders + returned_orders) / orders AS lost_order_rate
FROM lines GROUP BY 1, 2, 3
