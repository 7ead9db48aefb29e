SELECT * EXCLUDE (state, source_updated_at, extracted_at),
    IF(extracted_at IS NULL, NULL, TIMESTAMP '2026-03-01') AS source_updated_at,
    IF(extracted_at IS NULL, 'initial_load', 'incremental') AS bronze_source_batch
FROM raw_items_in WHERE state = 'current'
