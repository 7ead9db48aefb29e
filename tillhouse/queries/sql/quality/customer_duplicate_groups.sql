WITH RECURSIVE
identifiers AS (
    SELECT customer_id, 'email ' || email AS value
    FROM customers_in WHERE state = 'snapshot' AND email NOT IN ('', 'none@till.example')
    UNION ALL
    SELECT customer_id, 'code ' || customer_code
    FROM customers_in WHERE state = 'snapshot' AND customer_code != ''
),
ties AS (SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY value) AS b FROM identifiers),
links AS (SELECT a, b FROM ties UNION SELECT b, a FROM ties),
reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM src_customers ANTI JOIN links ON a = customer_id AND b < a
    UNION
    SELECT b, origin FROM reached JOIN links ON a = customer_id WHERE origin < b
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY customer_id
