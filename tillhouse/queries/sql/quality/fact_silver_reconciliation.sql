WITH
loaded AS (
    SELECT order_item_id, count(*) AS n, coalesce(sum(net), 0) AS net FROM merged_fact GROUP BY 1
),
sold AS (
    SELECT order_item_id, count(*) AS n, coalesce(sum(net), 0) AS net FROM current_lines GROUP BY 1
)
SELECT
    CASE
        WHEN loaded.n IS NULL THEN 'not loaded'
        WHEN sold.n IS NULL THEN 'no longer sold'
        WHEN loaded.net = sold.net THEN 'in step'
        ELSE 'stale net'
    END AS status,
    count(*) AS order_items,
    coalesce(sum(loaded.n), 0)::BIGINT AS fact_rows,
    coalesce(sum(sold.n), 0)::BIGINT AS silver_rows,
    coalesce(sum(loaded.net), 0)::DECIMAL(28, 2) AS fact_net,
    coalesce(sum(sold.net), 0)::DECIMAL(28, 2) AS silver_net
FROM loaded FULL JOIN sold USING (order_item_id)
GROUP BY 1
