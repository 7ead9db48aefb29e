SELECT order_item_id, order_id, product_id, quantity, unit_price,
    discount AS source_discount_amount,
    line_amount AS source_line_amount,
    (quantity * unit_price::DECIMAL(28, 2))::DECIMAL(18, 2) AS gross_amount,
    sha256(concat_ws('||', *COLUMNS(*))) AS record_hash
FROM src_order_items
