SELECT *, 0::BIGINT AS members_not_open, 0::BIGINT AS gaps, 0::BIGINT AS "overlaps",
    0::BIGINT AS repeats
FROM (
    SELECT 'dim_customer', count(DISTINCT customer_id), count(*) FROM customer_versions
    UNION ALL SELECT 'dim_product', count(DISTINCT product_id), count(*) FROM product_versions
    UNION ALL SELECT 'dim_store', count(DISTINCT store_id), count(*) FROM store_versions
) sizes (dimension_table, members, versions)
