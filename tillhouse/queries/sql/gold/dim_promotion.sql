SELECT promotion_key, promotion_id, promotion_code, product_id, channel, discount_pct, start_date,
    end_date
FROM promotions_in JOIN promotion_keys USING (promotion_id) WHERE state = 'snapshot'
UNION ALL
VALUES (-1, -1, 'NO_PROMOTION', -1, 'all', 0.00, DATE '1900-01-01', DATE '9999-12-31')
