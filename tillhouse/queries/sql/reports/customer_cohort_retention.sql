WITH
bought AS (
    SELECT customer_id, net, date_trunc('month', order_day)::DATE AS sold_month,
        min(date_trunc('month', order_day)::DATE) OVER (PARTITION BY customer_id) AS cohort_month
    FROM lines SEMI JOIN src_customers USING (customer_id) WHERE order_day IS NOT NULL
),
months AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_customers,
        unnest(range(1 + date_diff('month', cohort_month, (SELECT max(sold_month) FROM bought))))::INT
            AS months_since
    FROM bought GROUP BY cohort_month
)
SELECT
    m.cohort_month,
    months_since,
    cohort_customers,
    count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT customer_id) / cohort_customers AS retention_rate,
    coalesce(sum(net), 0)::DECIMAL(28, 2) AS net_sales,
    (sum(coalesce(sum(net), 0)) OVER (PARTITION BY m.cohort_month ORDER BY months_since))
        ::DECIMAL(28, 2) AS cumulative_net_sales
FROM months m LEFT JOIN bought b
    ON b.cohort_month = m.cohort_month
    AND date_diff('month', b.cohort_month, sold_month) = months_since
GROUP BY m.cohort_month, months_since, cohort_customers
