SELECT
    dimension_table,
    fact_rows,
    unknown_rows,
    (dimension_table != 'dim_date')::BIGINT AS unknown_members,
    IF(dimension_table = 'dim_date', unknown_rows, 0) AS orphan_rows,
    0::BIGINT AS duplicate_keys
FROM (
    SELECT
        count(*) AS fact_rows,
        count(*) FILTER (order_date_key = -1) AS dim_date,
        count(*) FILTER (customer_key = -1) AS dim_customer,
        count(*) FILTER (product_key = -1) AS dim_product,
        count(*) FILTER (store_key = -1) AS dim_store,
        count(*) FILTER (promotion_key = -1) AS dim_promotion,
        count(*) FILTER (channel_key = -1) AS dim_channel,
        count(*) FILTER (payment_method_key = -1) AS dim_payment_method,
        count(*) FILTER (order_status_key = -1) AS dim_order_status
    FROM first_fact
) UNPIVOT (unknown_rows FOR dimension_table IN (COLUMNS('dim_')))
