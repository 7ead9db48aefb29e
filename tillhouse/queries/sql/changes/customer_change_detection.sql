SELECT
    c.customer_id,
    IF(s.customer_id IS NULL, 'new', 'changed') AS change_type,
    IF(s.customer_id IS NULL, NULL, array_to_string(list_filter(
        ['customer_code', 'customer_name', 'email', 'country', 'signup_date', 'customer_status'],
        lambda name, i: c.raw_values[i] IS DISTINCT FROM s.raw_values[i]
    ), ',')) AS changed_columns,
    c.extracted_at
FROM customers_in c
LEFT JOIN customers_in s ON s.state = 'snapshot' AND s.customer_id = c.customer_id
WHERE c.state = 'current' AND c.raw_values IS DISTINCT FROM s.raw_values
