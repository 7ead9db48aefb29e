SELECT DISTINCT order_item_id, extracted_at, order_id, product_id, quantity, unit_price, discount,
    line_amount,
    coalesce(source_updated_at, TIMESTAMP '2026-01-01') AS source_updated_at,
    'incremental' AS bronze_source_batch
FROM chg_order_items
