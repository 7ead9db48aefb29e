WITH ids AS (
    SELECT prefix || '_' || table_name AS name, id, count(*) AS n,
        count(DISTINCT content) AS versions
    FROM source_rows GROUP BY ALL
)
SELECT
    name AS table_name,
    coalesce(sum(n), 0)::BIGINT AS total_rows,
    count(id) AS distinct_ids,
    count(*) FILTER (n > 1) AS repeated_ids,
    coalesce(max(n), 0) AS max_rows_per_id,
    coalesce(sum(n - versions), 0)::BIGINT AS exact_copies,
    repeated_ids = 0 AS is_unique
FROM (SELECT unnest(['src_', 'chg_']) || table_name AS name FROM source_names)
LEFT JOIN ids USING (name)
GROUP BY name
