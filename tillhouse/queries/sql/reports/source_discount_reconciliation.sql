SELECT year_number, month_number, channel_name,
    count(*) AS order_lines,
    sum(granted)::DECIMAL(28, 2) AS calculated_discount,
    sum(discount)::DECIMAL(28, 2) AS source_discount,
    sum(net)::DECIMAL(28, 2) AS calculated_net,
    sum(line_amount)::DECIMAL(28, 2) AS source_line_amount,
    count(*) FILTER (granted != discount) AS mismatched_lines
FROM lines GROUP BY ALL
