WITH
cancelled AS (
    SELECT order_id, true AS goes FROM orders_in WHERE state = 'snapshot' AND is_cancelled
),
judged AS (
    SELECT 'orders' AS table_name, total_amount AS amount, goes IS NULL AS stays
    FROM src_orders LEFT JOIN cancelled USING (order_id)
    UNION ALL
    SELECT 'order_items', line_amount, goes IS NULL
    FROM src_order_items LEFT JOIN cancelled USING (order_id)
)
SELECT
    table_name,
    count(stays) AS rows_before,
    count(*) FILTER (NOT stays) AS rows_deleted,
    count(*) FILTER (stays) AS rows_after,
    (sum(amount) FILTER (stays))::DECIMAL(28, 2) AS amount_after
FROM source_names LEFT JOIN judged USING (table_name)
WHERE table_name LIKE 'order%'
GROUP BY table_name
