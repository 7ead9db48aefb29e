SELECT * EXCLUDE (state, extracted_at, raw_values),
    sha256(coalesce(array_to_string(raw_values, '||'), '')) AS record_hash
FROM customers_in WHERE state = 'snapshot'
