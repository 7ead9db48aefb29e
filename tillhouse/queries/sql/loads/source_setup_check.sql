SELECT table_name, column_count::INT AS column_count,
    table_name IN (SELECT table_name FROM source_rows WHERE prefix = 'src') AS has_rows
FROM (
    VALUES
        ('customers', (SELECT count(*) FROM (DESCRIBE src_customers))),
        ('products', (SELECT count(*) FROM (DESCRIBE src_products))),
        ('stores', (SELECT count(*) FROM (DESCRIBE src_stores))),
        ('promotions', (SELECT count(*) FROM (DESCRIBE src_promotions))),
        ('orders', (SELECT count(*) FROM (DESCRIBE src_orders))),
        ('order_items', (SELECT count(*) FROM (DESCRIBE src_order_items)))
) widths (table_name, column_count)
