SELECT channel, count(*) AS lines,
    sum(gross)::DECIMAL(28, 2) AS gross_amount,
    sum(granted)::DECIMAL(28, 2) AS discount_amount,
    sum(net)::DECIMAL(28, 2) AS net_amount
FROM lines GROUP BY ALL
