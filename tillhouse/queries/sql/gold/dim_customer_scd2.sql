SELECT * EXCLUDE (state, raw_values, is_current),
    IF(state = 'snapshot', TIMESTAMP '2026-01-01', TIMESTAMP '2026-03-01') AS effective_from,
    IF(is_current, NULL, TIMESTAMP '2026-03-01') AS effective_to,
    is_current
FROM customer_versions
