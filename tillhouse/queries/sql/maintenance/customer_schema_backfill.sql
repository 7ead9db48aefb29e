SELECT * EXCLUDE (state, extracted_at)
    REPLACE (coalesce(source_updated_at, TIMESTAMP '2026-01-01') AS source_updated_at)
FROM raw_customers_in WHERE state = 'current'
