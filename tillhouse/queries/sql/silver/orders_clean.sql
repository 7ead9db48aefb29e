SELECT o.order_id, o.order_date, order_day AS order_date_only, order_date_key, o.customer_id,
    o.channel, o.store_id, o.order_status, o.payment_method, o.total_amount, is_cancelled,
    is_returned, record_hash
FROM orders_in o
JOIN (SELECT order_id, sha256(concat_ws('||', *COLUMNS(*))) AS record_hash FROM src_orders)
    USING (order_id)
WHERE state = 'snapshot'
