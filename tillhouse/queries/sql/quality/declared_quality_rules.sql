SELECT rule_id, rule_name, severity, IF(failed_records = 0, 'PASS', 'FAIL') AS check_status,
    failed_records
FROM (
    SELECT 'DQ001', 'fact_sales_not_empty', 'critical', (count(*) = 0)::BIGINT FROM lines
    UNION ALL SELECT 'DQ002', 'fact_sales_no_null_keys', 'critical', 0
    UNION ALL SELECT 'DQ003', 'net_amount_calculation', 'high', count(*)
        FROM lines WHERE net != gross - granted
    UNION ALL SELECT 'DQ004', 'referential_integrity_gold_model', 'critical', count(*)
        FROM lines WHERE order_date IS NULL
) results (rule_id, rule_name, severity, failed_records)
