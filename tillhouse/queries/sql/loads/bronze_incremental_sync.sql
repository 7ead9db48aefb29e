WITH ids AS (
    SELECT table_name, id, count(*) FILTER (prefix = 'src') AS held, bool_or(prefix = 'chg') AS sent
    FROM source_rows GROUP BY ALL
)
SELECT
    table_name,
    count(*) FILTER (held = 0) AS rows_inserted,
    coalesce(sum(held) FILTER (sent), 0)::BIGINT AS rows_updated,
    coalesce(sum(held) FILTER (NOT sent), 0)::BIGINT AS rows_untouched,
    rows_inserted + rows_updated + rows_untouched AS total_rows
FROM source_names LEFT JOIN ids USING (table_name)
GROUP BY table_name
