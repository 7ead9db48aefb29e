SELECT
    order_id,
    total_amount AS old_total,
    sum(line_amount)::DECIMAL(14, 2) AS new_total,
    count(order_item_id) AS order_lines,
    total_amount IS DISTINCT FROM sum(line_amount) AS is_changed
FROM src_orders LEFT JOIN src_order_items USING (order_id)
GROUP BY order_id, total_amount
