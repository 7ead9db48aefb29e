SELECT
    extracted_at,
    count(*) AS total_rows,
    count(*) FILTER (no_units) AS bad_quantity,
    count(*) FILTER (negative) AS negative_amount,
    count(*) FILTER (over_gross) AS discount_over_gross,
    count(*) FILTER (no_product) AS unknown_product,
    count(*) FILTER (no_units OR negative OR over_gross OR no_product) AS failed_rows,
    IF(failed_rows = 0, 'PASS', 'FAIL') AS check_status
FROM (
    SELECT
        extracted_at,
        quantity <= 0 AS no_units,
        line_amount < 0 AS negative,
        discount > quantity * unit_price::DECIMAL(28, 2) AS over_gross,
        NOT EXISTS (SELECT 1 FROM src_products p WHERE p.product_id = i.product_id)
            AND NOT EXISTS (
                SELECT 1 FROM chg_products p
                WHERE p.product_id = i.product_id AND p.extracted_at <= i.extracted_at
            ) AS no_product
    FROM chg_order_items i
)
GROUP BY extracted_at
