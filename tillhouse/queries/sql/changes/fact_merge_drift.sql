SELECT order_item_id,
    s.pct AS old_pct, c.pct AS new_pct,
    s.discount AS old_discount, c.discount AS new_discount,
    s.line_amount AS old_line_amount, c.line_amount AS new_line_amount
FROM (SELECT DISTINCT * FROM lines) s
JOIN (SELECT DISTINCT * FROM current_lines) c USING (order_item_id)
WHERE c.watched IS NOT DISTINCT FROM s.watched
    AND (s.pct, s.discount, s.line_amount) IS DISTINCT FROM (c.pct, c.discount, c.line_amount)
