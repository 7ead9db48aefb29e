SELECT rule_name, IF(count(order_item_id) = 0, 'PASS', 'FAIL') AS check_status,
    IF(rule_name LIKE '%DUPLICATED%', count(DISTINCT order_item_id), count(order_item_id))
        AS failed_records
FROM (
    SELECT unnest([
        'DQ_FACT_DUPLICATED_ORDER_ITEM', 'DQ_FACT_UNKNOWN_CUSTOMER', 'DQ_FACT_UNKNOWN_PRODUCT',
        'DQ_NEGATIVE_QUANTITY', 'DQ_NEGATIVE_NET_AMOUNT', 'DQ_DISCOUNT_GREATER_THAN_GROSS',
        'DQ_CURRENT_CUSTOMER_DUPLICATES', 'DQ_CURRENT_PRODUCT_DUPLICATES'
    ]) AS rule_name
) LEFT JOIN failed_lines USING (rule_name)
GROUP BY rule_name
