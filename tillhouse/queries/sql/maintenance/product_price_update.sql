SELECT
    product_id,
    price AS old_price,
    IF(is_active, round(price * 1.10, 2), price)::DECIMAL(12, 2) AS new_price,
    is_active IS TRUE AS is_updated,
    IF(is_active, TIMESTAMP '2026-03-01', NULL) AS source_updated_at
FROM src_products
