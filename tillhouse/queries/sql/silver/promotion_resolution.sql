SELECT DISTINCT order_item_id, order_id, l.product_id, l.channel AS order_channel,
    order_day AS order_date_only, promotion_id, p.promotion_code, discount_pct, start_date,
    end_date, p.channel AS promotion_channel
FROM lines l JOIN promotions_in p USING (state, promotion_id)
