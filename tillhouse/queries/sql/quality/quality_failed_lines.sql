SELECT order_item_id, rule_name, order_id, count(*) AS copies FROM failed_lines GROUP BY ALL
