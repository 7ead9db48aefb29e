SELECT full_date, is_weekend,
    count(DISTINCT order_id) AS orders,
    coalesce(sum(net), 0)::DECIMAL(28, 2) AS net_sales,
    sum(net_sales) OVER (PARTITION BY date_trunc('month', full_date) ORDER BY full_date)
        ::DECIMAL(28, 2) AS month_to_date
FROM days LEFT JOIN lines ON order_day = full_date
WHERE NOT is_new
GROUP BY full_date, is_weekend
