SELECT
    l.promotion_id AS old_promotion_id,
    coalesce(w.promotion_id, -1) AS new_promotion_id,
    count(*) AS order_lines,
    sum(net)::DECIMAL(28, 2) AS old_net,
    sum(round(gross::DECIMAL(24, 2) * (100.00 - coalesce(w.discount_pct, 0.00)) * 0.01, 2))
        ::DECIMAL(28, 2) AS new_net
FROM lines l
LEFT JOIN winners_in w
    ON w.state = 'current'
    AND w.product_id = l.product_id
    AND w.order_day = l.order_day
    AND w.order_channel IS NOT DISTINCT FROM l.channel
WHERE l.promotion_id != coalesce(w.promotion_id, -1) OR pct != coalesce(w.discount_pct, 0)
GROUP BY ALL
