SELECT * EXCLUDE (state, raw_values, is_current),
    TIMESTAMP '2026-01-01' AS effective_from, NULL::TIMESTAMP AS effective_to, true AS is_current
FROM store_versions WHERE state = 'snapshot'
UNION ALL
VALUES (-1, -1, 'UNKNOWN', 'Unknown Store', 'Unknown', 'Unknown', DATE '1900-01-01',
    TIMESTAMP '1900-01-01', NULL, true)
