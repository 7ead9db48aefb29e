WITH
loads AS (
    SELECT DISTINCT (content ->> 'extracted_at')::TIMESTAMP AS extracted_at
    FROM source_rows WHERE prefix = 'chg'
),
images AS (
    SELECT DISTINCT table_name, id,
        coalesce((content ->> 'extracted_at')::TIMESTAMP, '-infinity') AS since,
        json_merge_patch(content, '{"extracted_at": null, "source_updated_at": null}') AS record
    FROM source_rows
),
spans AS (
    SELECT *,
        lead(since, 1, 'infinity') OVER history AS until,
        record::TEXT IS DISTINCT FROM lag(record::TEXT) OVER history AS differs
    FROM images WINDOW history AS (PARTITION BY table_name, id ORDER BY since)
),
arrivals AS (
    SELECT item.id, min(greatest(item.since, header.since)) AS since
    FROM (SELECT * FROM spans WHERE table_name = 'order_items') item
    JOIN (SELECT * FROM spans WHERE table_name = 'orders') header
        ON header.id = (item.record ->> 'order_id')::BIGINT
        AND header.since < item.until
        AND item.since < header.until
    GROUP BY item.id
),
fact_rows AS (SELECT since FROM arrivals LEFT JOIN src_order_items ON order_item_id = id),
opened AS (SELECT table_name, since FROM spans WHERE differs)
SELECT
    extracted_at,
    (SELECT count(*) FROM opened WHERE table_name = 'customers' AND since = extracted_at)
        AS customer_versions,
    (SELECT count(*) FROM opened WHERE table_name = 'products' AND since = extracted_at)
        AS product_versions,
    (SELECT count(*) FROM opened WHERE table_name = 'stores' AND since = extracted_at)
        AS store_versions,
    (SELECT count(*) FROM fact_rows WHERE since = extracted_at) AS fact_rows_inserted,
    (SELECT count(*) FROM fact_rows WHERE since <= extracted_at) AS fact_rows
FROM loads
