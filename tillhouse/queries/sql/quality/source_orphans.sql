WITH
relationships (child_table, child_column, parent) AS (
    VALUES
        ('orders', 'customer_id', 'customers'),
        ('orders', 'store_id', 'stores'),
        ('order_items', 'order_id', 'orders'),
        ('order_items', 'product_id', 'products'),
        ('promotions', 'product_id', 'products')
),
children AS (
    SELECT relationships.*, id AS child_id, (content ->> child_column)::BIGINT AS parent_id
    FROM relationships LEFT JOIN source_rows ON prefix = 'src' AND table_name = child_table
),
parents AS (
    SELECT table_name AS parent, id AS parent_id, bool_and(prefix = 'chg') AS is_late
    FROM source_rows GROUP BY ALL
)
SELECT
    child_table,
    child_column,
    count(child_id) AS child_rows,
    count(child_id) - count(parent_id) AS null_rows,
    count(parent_id) FILTER (is_late IS NOT FALSE) AS orphan_rows,
    count(DISTINCT parent_id) FILTER (is_late IS NOT FALSE) AS orphan_ids,
    count(*) FILTER (is_late) AS resolved_rows
FROM children LEFT JOIN parents USING (parent, parent_id)
GROUP BY child_table, child_column
