SELECT DISTINCT
    order_item_id,
    order_id,
    coalesce(w.promotion_id, -1) AS promotion_id,
    coalesce(w.discount_pct, 0.00) AS discount_pct,
    round(gross::DECIMAL(24, 2) * (100.00 - coalesce(w.discount_pct, 0.00)) * 0.01, 2)
        ::DECIMAL(18, 2) AS net_amount
FROM current_lines l
SEMI JOIN last_items USING (order_item_id)
LEFT JOIN winners_in w
    ON w.state = 'snapshot'
    AND w.product_id = l.product_id
    AND w.order_day = l.order_day
    AND w.order_channel IS NOT DISTINCT FROM l.channel
