SELECT dimension_name, member_key, member_name,
    CASE WHEN dimension_name = 'order_status' THEN member_name = 'cancelled' END AS is_cancelled,
    CASE WHEN dimension_name = 'order_status' THEN member_name = 'returned' END AS is_returned
FROM labels WHERE NOT is_new
