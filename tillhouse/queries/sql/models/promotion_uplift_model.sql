SELECT category, count(*) AS order_lines, avg(pct) AS mean_pct,
    IF(min(pct) < max(pct), regr_intercept(quantity, pct), NULL) AS base_quantity,
    IF(min(pct) < max(pct), regr_slope(quantity, pct), NULL) AS units_per_point
FROM product_lines WHERE quantity > 0
GROUP BY category
