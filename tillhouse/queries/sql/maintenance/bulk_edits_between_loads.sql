WITH
delivered (table_name, id, extracted_at, amount, parent, flag) AS (
    SELECT 'products', product_id, extracted_at, price, NULL, is_active
    FROM (FROM src_products UNION ALL BY NAME FROM chg_products)
    UNION ALL
    SELECT 'orders', order_id, extracted_at, total_amount, order_id,
        lower(trim(order_status, ' ')) = 'cancelled'
    FROM (FROM src_orders UNION ALL BY NAME FROM chg_orders)
    UNION ALL
    SELECT 'order_items', order_item_id, extracted_at, line_amount, order_id, NULL
    FROM (FROM src_order_items UNION ALL BY NAME FROM chg_order_items)
),
first_rows AS (SELECT * FROM delivered WHERE extracted_at IS NULL),
older AS (
    SELECT DISTINCT ON (table_name, id) * FROM delivered
    WHERE extracted_at < (SELECT max(extracted_at) FROM delivered) ORDER BY extracted_at DESC
),
newest AS (
    SELECT DISTINCT * FROM delivered WHERE extracted_at = (SELECT max(extracted_at) FROM delivered)
),
synced AS (
    SELECT * FROM first_rows ANTI JOIN older USING (table_name, id)
    UNION ALL
    SELECT older.* FROM older LEFT JOIN first_rows USING (table_name, id)
),
edited AS (
    SELECT table_name, id, amount AS old_amount,
        EXISTS (FROM synced o WHERE o.table_name = 'orders' AND o.flag AND o.id = s.parent) AS goes,
        CASE WHEN table_name = 'products' AND flag THEN round(amount * 1.10, 2)
            WHEN table_name = 'orders' THEN (
                SELECT sum(i.amount) FROM synced i
                WHERE i.table_name = 'order_items' AND i.parent = s.id)
            ELSE amount END AS amount
    FROM synced s
),
remaining AS (SELECT * FROM edited WHERE NOT goes),
last_rows AS (
    SELECT table_name, amount FROM remaining ANTI JOIN newest USING (table_name, id)
    UNION ALL
    SELECT table_name, newest.amount FROM newest LEFT JOIN remaining USING (table_name, id)
)
SELECT
    name AS table_name,
    (SELECT count(*) FROM remaining WHERE table_name = name AND amount IS DISTINCT FROM old_amount)
        AS rows_changed,
    (SELECT count(*) FROM edited WHERE table_name = name AND goes) AS rows_deleted,
    (SELECT count(*) FROM last_rows WHERE table_name = name) AS rows_after,
    (SELECT sum(amount) FROM last_rows WHERE table_name = name)::DECIMAL(28, 2) AS amount_after
FROM (SELECT unnest(['products', 'orders', 'order_items']) AS name)
