SELECT
    customer_id,
    row_number() OVER history::INT AS version_number,
    customer_code, customer_name, email, country, signup_date, customer_status,
    coalesce(extracted_at, TIMESTAMP '2026-01-01') AS effective_from,
    lead(extracted_at) OVER history AS effective_to,
    effective_to IS NULL AS is_current
FROM (
    SELECT * FROM customers_in WHERE state != 'current'
    QUALIFY raw_values IS DISTINCT FROM
        lag(raw_values) OVER (PARTITION BY customer_id ORDER BY extracted_at NULLS FIRST)
)
WINDOW history AS (PARTITION BY customer_id ORDER BY extracted_at NULLS FIRST)
