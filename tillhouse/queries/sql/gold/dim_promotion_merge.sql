WITH terms AS (
    SELECT DISTINCT ON (
        promotion_id, coalesce(promotion_code, ''), coalesce(product_id, -1), coalesce(channel, ''),
        coalesce(discount_pct, 0), coalesce(start_date, '1900-01-01'),
        coalesce(end_date, '9999-12-31')
    ) *
    FROM promotions_in ORDER BY state DESC
)
SELECT promotion_key, promotion_id, promotion_code, product_id, channel, discount_pct, start_date,
    end_date,
    CASE
        WHEN state = 'snapshot' THEN 'kept'
        WHEN count(*) OVER (PARTITION BY promotion_id) = 2 THEN 'updated'
        ELSE 'inserted'
    END AS merge_action
FROM terms JOIN promotion_keys USING (promotion_id)
QUALIFY state = min(state) OVER (PARTITION BY promotion_id)
