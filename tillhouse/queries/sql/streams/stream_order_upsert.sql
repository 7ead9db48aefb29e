SELECT order_id, order_date, customer_id, channel, store_id, order_status, payment_method,
    total_amount, is_cancelled, is_returned, extracted_at
FROM orders_in WHERE state = 'current'
