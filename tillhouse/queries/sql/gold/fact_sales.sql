SELECT sales_key, order_id, order_item_id, order_date_key, customer_key, product_key, store_key,
    promotion_key, channel_key, payment_method_key, order_status_key, quantity, unit_price,
    gross::DECIMAL(14, 2) AS gross_amount,
    pct AS discount_pct,
    granted::DECIMAL(14, 2) AS discount_amount,
    net::DECIMAL(14, 2) AS net_amount,
    discount::DECIMAL(14, 2) AS source_discount_amount,
    line_amount AS source_line_amount,
    is_cancelled, is_returned
FROM first_fact
