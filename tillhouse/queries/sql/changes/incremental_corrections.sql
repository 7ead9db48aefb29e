SELECT DISTINCT
    order_item_id,
    array_to_string(list_filter(
        ['order_id', 'order_item_id', 'order_date', 'customer_id', 'store_id', 'channel',
            'payment_method', 'order_status', 'product_id', 'quantity', 'unit_price',
            'promotion_id'],
        lambda name, i: c.watched[i] IS DISTINCT FROM s.watched[i]
    ), ',') AS changed_fields,
    s.net AS old_net,
    c.net AS new_net
FROM (SELECT DISTINCT * FROM lines) s
JOIN (SELECT DISTINCT * FROM current_lines) c USING (order_item_id)
WHERE c.watched IS DISTINCT FROM s.watched
