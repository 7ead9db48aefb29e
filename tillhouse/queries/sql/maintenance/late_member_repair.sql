WITH late AS (
    SELECT table_name[:-2] AS dimension_name, id AS member_id,
        min((content ->> 'extracted_at')::TIMESTAMP) AS arrived_at
    FROM source_rows GROUP BY ALL HAVING bool_and(prefix = 'chg')
)
SELECT DISTINCT order_item_id, dimension_name, member_id, arrived_at
FROM (
    SELECT order_item_id,
        unnest(['customer', 'product', 'store']) AS dimension_name,
        unnest([customer_id, product_id, store_id]) AS member_id
    FROM lines
) JOIN late USING (dimension_name, member_id)
