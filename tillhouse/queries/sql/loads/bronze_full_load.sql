SELECT n.table_name, count(id) AS total_rows, count(DISTINCT id) AS distinct_ids,
    count(id) AS logged_rows, 'SUCCESS' AS status
FROM source_names n LEFT JOIN source_rows r ON r.table_name = n.table_name AND prefix = 'src'
GROUP BY n.table_name
