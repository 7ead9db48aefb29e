SELECT order_id, order_item_id, order_date, order_day AS order_date_only, order_date_key,
    customer_id, store_id, channel, payment_method, order_status, is_cancelled, is_returned,
    product_id, quantity, unit_price, gross AS gross_amount,
    promotion_id AS resolved_promotion_id, promotion_code AS resolved_promotion_code,
    pct AS discount_pct, granted AS calculated_discount_amount, net AS calculated_net_amount,
    discount AS source_discount_amount, line_amount AS source_line_amount,
    customer_code, customer_name, customers_in.country AS customer_country, customer_status,
    product_code, product_name, category, subcategory, brand,
    price AS product_list_price, is_active AS product_is_active,
    store_code, store_name, region AS store_region, stores_in.country AS store_country
FROM lines
LEFT JOIN customers_in USING (state, customer_id)
LEFT JOIN products_in USING (state, product_id)
LEFT JOIN stores_in USING (state, store_id)
