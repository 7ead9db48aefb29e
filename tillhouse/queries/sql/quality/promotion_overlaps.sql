WITH ranked AS (
    SELECT *,
        row_number() OVER (ORDER BY discount_pct NULLS FIRST, start_date, promotion_id) AS rank
    FROM promotions_in WHERE state = 'snapshot' AND channel IS NOT NULL
)
SELECT
    a.promotion_id AS winner_id,
    b.promotion_id AS loser_id,
    a.product_id,
    greatest(a.start_date, b.start_date) AS overlap_start,
    least(a.end_date, b.end_date) AS overlap_end,
    (overlap_end - overlap_start + 1)::INT AS overlap_days
FROM ranked a JOIN ranked b ON a.product_id = b.product_id AND a.rank > b.rank
WHERE (a.channel = b.channel OR 'all' IN (a.channel, b.channel))
    AND a.start_date <= a.end_date AND b.start_date <= b.end_date
    AND a.start_date <= b.end_date AND b.start_date <= a.end_date
