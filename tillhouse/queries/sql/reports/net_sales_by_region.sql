SELECT
    year_number,
    quarter(order_day)::INT AS quarter_number,
    IF(s.store_id IS NULL, 'Unknown', s.country) AS country,
    IF(s.store_id IS NULL, 'Unknown', s.region) AS region,
    count(DISTINCT order_id) AS orders,
    count(*) AS order_lines,
    sum(net)::DECIMAL(28, 2) AS net_sales
FROM lines l LEFT JOIN stores_in s ON s.state = 'snapshot' AND s.store_id = l.store_id
GROUP BY ALL
