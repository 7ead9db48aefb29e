SELECT
    sum(gross)::DECIMAL(28, 2) AS gross_sales,
    sum(granted)::DECIMAL(28, 2) AS discount_amount,
    sum(net)::DECIMAL(28, 2) AS net_sales,
    count(DISTINCT order_id) AS orders,
    count(*) AS order_lines,
    sum(quantity)::BIGINT AS units_sold,
    net_sales / nullif(orders, 0) AS average_order_value,
    discount_amount / nullif(gross_sales, 0) AS discount_rate,
    count(DISTINCT order_id) FILTER (is_cancelled) AS cancelled_orders,
    count(DISTINCT order_id) FILTER (is_returned) AS returned_orders,
    (sum(net) FILTER (promotion_id != -1))::DECIMAL(28, 2) AS net_with_promotion,
    (sum(net) FILTER (promotion_id = -1))::DECIMAL(28, 2) AS net_without_promotion,
    (sum(granted) FILTER (promotion_id != -1))::DECIMAL(28, 2) AS promotion_discount,
    net_with_promotion / nullif(net_sales, 0) AS promotion_share
FROM lines
