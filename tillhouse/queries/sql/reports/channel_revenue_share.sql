SELECT year_number, channel_name,
    sum(net)::DECIMAL(28, 2) AS net_sales,
    net_sales / nullif(sum(net_sales) OVER (PARTITION BY year_number), 0) AS revenue_share
FROM lines GROUP BY year_number, channel_name
