SELECT * EXCLUDE (state, raw_values, is_current),
    TIMESTAMP '2026-01-01' AS effective_from, NULL::TIMESTAMP AS effective_to, true AS is_current
FROM product_versions WHERE state = 'snapshot'
UNION ALL
VALUES (-1, -1, 'UNKNOWN', 'Unknown Product', 'Unknown', 'Unknown', 'Unknown', 0.00, false,
    TIMESTAMP '1900-01-01', NULL, true)
