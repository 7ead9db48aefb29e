SELECT * EXCLUDE (state, raw_values, is_current),
    TIMESTAMP '2026-01-01' AS effective_from, NULL::TIMESTAMP AS effective_to, true AS is_current
FROM customer_versions WHERE state = 'snapshot'
UNION ALL
VALUES (-1, -1, 'UNKNOWN', 'Unknown Customer', 'unknown@email.com', 'Unknown', DATE '1900-01-01',
    'unknown', TIMESTAMP '1900-01-01', NULL, true)
