-- Terms that the statements in the subfolders share. A table named *_in holds two states:
-- 'snapshot', as first delivered, and 'current', with each id's latest change applied.
WITH
last_customers AS (
    SELECT DISTINCT ON (customer_id) * FROM chg_customers ORDER BY extracted_at DESC
),
last_products AS (SELECT DISTINCT ON (product_id) * FROM chg_products ORDER BY extracted_at DESC),
last_stores AS (SELECT DISTINCT ON (store_id) * FROM chg_stores ORDER BY extracted_at DESC),
last_promotions AS (
    SELECT DISTINCT ON (promotion_id) * FROM chg_promotions ORDER BY extracted_at DESC
),
last_orders AS (SELECT DISTINCT ON (order_id) * FROM chg_orders ORDER BY extracted_at DESC),
last_items AS (
    SELECT DISTINCT ON (order_item_id) * FROM chg_order_items ORDER BY extracted_at DESC
),

raw_customers_in AS (
    SELECT 'snapshot' AS state, * FROM src_customers
    UNION ALL BY NAME
    SELECT 'current' AS state, * FROM src_customers ANTI JOIN last_customers USING (customer_id)
    UNION ALL BY NAME
    SELECT 'current' AS state, * FROM last_customers
    UNION ALL BY NAME
    SELECT DISTINCT 'extract' AS state, * FROM chg_customers
),
raw_products_in AS (
    SELECT 'snapshot' AS state, * FROM src_products
    UNION ALL BY NAME
    SELECT 'current' AS state, * FROM src_products ANTI JOIN last_products USING (product_id)
    UNION ALL BY NAME
    SELECT 'current' AS state, * FROM last_products
    UNION ALL BY NAME
    SELECT DISTINCT 'extract' AS state, * FROM chg_products
),
raw_stores_in AS (
    SELECT 'snapshot' AS state, * FROM src_stores
    UNION ALL BY NAME
    SELECT 'current' AS state, * FROM src_stores ANTI JOIN last_stores USING (store_id)
    UNION ALL BY NAME
    SELECT 'current' AS state, * FROM last_stores
),
raw_promotions_in AS (
    SELECT 'snapshot' AS state, * FROM src_promotions
    UNION ALL BY NAME
    SELECT 'current' AS state, * FROM src_promotions ANTI JOIN last_promotions USING (promotion_id)
    UNION ALL BY NAME
    SELECT 'current' AS state, * FROM last_promotions
),
raw_orders_in AS (
    SELECT 'snapshot' AS state, * FROM src_orders
    UNION ALL BY NAME
    SELECT 'current' AS state, * FROM src_orders ANTI JOIN last_orders USING (order_id)
    UNION ALL BY NAME
    SELECT 'current' AS state, * FROM last_orders
),
raw_items_in AS (
    SELECT 'snapshot' AS state, * FROM src_order_items
    UNION ALL BY NAME
    SELECT 'current' AS state, * FROM src_order_items ANTI JOIN last_items USING (order_item_id)
    UNION ALL BY NAME
    SELECT 'current' AS state, last_items.*
    FROM last_items LEFT JOIN src_order_items USING (order_item_id)
),

-- Title case, worked out once for every text that is displayed.
titles AS (
    SELECT
        raw,
        array_to_string(
            [upper(word[1]) || word[2:] FOR word IN string_split(lower(trim(raw, ' ')), ' ')], ' '
        ) AS titled
    FROM (
        SELECT unnest([customer_name, country]) AS raw FROM raw_customers_in
        UNION SELECT unnest([product_name, category, subcategory, brand]) FROM raw_products_in
        UNION SELECT unnest([store_name, region, country]) FROM raw_stores_in
    )
),
customers_in AS (
    SELECT
        state,
        extracted_at,
        customer_id,
        trim(r.customer_code, ' ') AS customer_code,
        (SELECT titled FROM titles WHERE raw = r.customer_name) AS customer_name,
        lower(trim(r.email, ' ')) AS email,
        (SELECT titled FROM titles WHERE raw = r.country) AS country,
        signup_date,
        lower(trim(r.customer_status, ' ')) AS customer_status,
        [r.customer_code, r.customer_name, r.email, r.country, signup_date::TEXT, r.customer_status]
            AS raw_values
    FROM raw_customers_in r
),
products_in AS (
    SELECT
        state,
        extracted_at,
        product_id,
        trim(r.product_code, ' ') AS product_code,
        (SELECT titled FROM titles WHERE raw = r.product_name) AS product_name,
        (SELECT titled FROM titles WHERE raw = r.category) AS category,
        (SELECT titled FROM titles WHERE raw = r.subcategory) AS subcategory,
        (SELECT titled FROM titles WHERE raw = r.brand) AS brand,
        price,
        is_active,
        [r.product_code, r.product_name, r.category, r.subcategory, r.brand, price::TEXT,
            is_active::TEXT] AS raw_values
    FROM raw_products_in r
),
stores_in AS (
    SELECT
        state,
        extracted_at,
        store_id,
        trim(r.store_code, ' ') AS store_code,
        (SELECT titled FROM titles WHERE raw = r.store_name) AS store_name,
        (SELECT titled FROM titles WHERE raw = r.region) AS region,
        (SELECT titled FROM titles WHERE raw = r.country) AS country,
        open_date,
        [r.store_code, r.store_name, r.region, r.country, open_date::TEXT] AS raw_values
    FROM raw_stores_in r
),
promotions_in AS (
    SELECT
        state,
        promotion_id,
        trim(promotion_code, ' ') AS promotion_code,
        product_id,
        start_date,
        end_date,
        discount_pct,
        lower(trim(channel, ' ')) AS channel
    FROM raw_promotions_in
),
orders_in AS (
    SELECT
        state,
        order_id,
        order_date,
        order_date::DATE AS order_day,
        strftime(order_date, '%Y%m%d')::INT AS order_date_key,
        year(order_date)::INT AS year_number,
        month(order_date)::INT AS month_number,
        customer_id,
        lower(trim(r.channel, ' ')) AS channel,
        coalesce(lower(trim(r.channel, ' ')), 'unknown') AS channel_name,
        store_id,
        lower(trim(r.order_status, ' ')) AS order_status,
        lower(trim(r.payment_method, ' ')) AS payment_method,
        total_amount,
        coalesce(lower(trim(r.order_status, ' ')) = 'cancelled', false) AS is_cancelled,
        coalesce(lower(trim(r.order_status, ' ')) = 'returned', false) AS is_returned,
        extracted_at
    FROM raw_orders_in r
),

-- The best promotion of each state for everything that was sold in either state.
unpriced_lines_in AS (
    SELECT o.*, i.order_item_id, i.product_id, i.quantity, i.unit_price, i.discount, i.line_amount,
        (i.quantity * i.unit_price::DECIMAL(28, 2))::DECIMAL(18, 2) AS gross
    FROM raw_items_in i JOIN orders_in o USING (state, order_id)
),
winners_in AS (
    SELECT p.*, sale.order_day, sale.channel AS order_channel
    FROM (SELECT DISTINCT product_id, order_day, channel FROM unpriced_lines_in) sale
    JOIN promotions_in p
        ON p.product_id = sale.product_id
        AND sale.order_day >= p.start_date
        AND sale.order_day <= p.end_date
        AND p.channel IN ('all', sale.channel)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY p.state, sale.product_id, sale.order_day, sale.channel
        ORDER BY p.discount_pct DESC NULLS LAST, p.start_date DESC, p.promotion_id DESC
    )
),
lines_in AS (
    SELECT
        l.*,
        coalesce(w.promotion_id, -1) AS promotion_id,
        coalesce(w.promotion_code, 'NO_PROMOTION') AS promotion_code,
        coalesce(w.discount_pct, 0)::DECIMAL(5, 2) AS pct,
        round(gross::DECIMAL(24, 2) * pct * 0.01, 2)::DECIMAL(18, 2) AS granted,
        round(gross::DECIMAL(24, 2) * (100.00 - pct) * 0.01, 2)::DECIMAL(18, 2) AS net,
        [l.order_id::TEXT, l.order_item_id::TEXT, l.order_date::TEXT, l.customer_id::TEXT,
            l.store_id::TEXT, l.channel, l.payment_method, l.order_status, l.product_id::TEXT,
            l.quantity::TEXT, l.unit_price::TEXT, coalesce(w.promotion_id, -1)::TEXT] AS watched
    FROM unpriced_lines_in l
    LEFT JOIN winners_in w
        ON w.state = l.state
        AND w.product_id = l.product_id
        AND w.order_day = l.order_day
        AND w.order_channel IS NOT DISTINCT FROM l.channel
),
lines AS (SELECT * FROM lines_in WHERE state = 'snapshot'),
current_lines AS (SELECT * FROM lines_in WHERE state = 'current'),
product_lines AS (
    SELECT
        l.* EXCLUDE (product_id),
        coalesce(p.product_id, -1) AS product_id,
        CASE WHEN p.product_id IS NULL THEN 'Unknown' ELSE p.category END AS category,
        CASE WHEN p.product_id IS NULL THEN 'Unknown' ELSE p.subcategory END AS subcategory
    FROM lines l LEFT JOIN products_in p ON p.state = 'snapshot' AND p.product_id = l.product_id
),

-- The dimensions after both loads. A member's state tells which load added it.
customer_versions AS (
    SELECT
        row_number() OVER (ORDER BY state DESC, customer_id) AS customer_key,
        *,
        state = min(state) OVER (PARTITION BY customer_id) AS is_current
    FROM (
        SELECT DISTINCT ON (customer_id, raw_values) * EXCLUDE (extracted_at)
        FROM customers_in WHERE state != 'extract' ORDER BY state DESC
    )
),
product_versions AS (
    SELECT
        row_number() OVER (ORDER BY state DESC, product_id) AS product_key,
        *,
        state = min(state) OVER (PARTITION BY product_id) AS is_current
    FROM (
        SELECT DISTINCT ON (product_id, raw_values) * EXCLUDE (extracted_at)
        FROM products_in WHERE state != 'extract' ORDER BY state DESC
    )
),
store_versions AS (
    SELECT
        row_number() OVER (ORDER BY state DESC, store_id) AS store_key,
        *,
        state = min(state) OVER (PARTITION BY store_id) AS is_current
    FROM (
        SELECT DISTINCT ON (store_id, raw_values) * EXCLUDE (extracted_at)
        FROM stores_in ORDER BY state DESC
    )
),
promotion_keys AS (
    SELECT row_number() OVER (ORDER BY max(state) DESC, promotion_id) AS promotion_key, promotion_id
    FROM promotions_in GROUP BY promotion_id
),
labels AS (
    SELECT
        dimension_name,
        row_number() OVER (PARTITION BY dimension_name ORDER BY max(state) DESC, member_name)
            AS member_key,
        member_name,
        max(state) = 'current' AS is_new
    FROM orders_in
    UNPIVOT (member_name FOR dimension_name IN (channel, payment_method, order_status))
    WHERE member_name != 'unknown'
    GROUP BY dimension_name, member_name
    UNION ALL
    SELECT unnest(['channel', 'payment_method', 'order_status']), -1, 'unknown', false
),
days AS (
    SELECT
        strftime(full_date, '%Y%m%d')::INT AS date_key,
        full_date,
        day(full_date)::INT AS day_number,
        dayname(full_date) AS day_name,
        week(full_date)::INT AS week_number,
        month(full_date)::INT AS month_number,
        monthname(full_date) AS month_name,
        quarter(full_date)::INT AS quarter_number,
        year(full_date)::INT AS year_number,
        isodow(full_date) > 5 AS is_weekend,
        max(state) = 'current' AS is_new
    FROM (
        SELECT state,
            unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE
                AS full_date
        FROM orders_in GROUP BY state
    )
    GROUP BY full_date
),

-- The fact after each load. A line takes the keys that its members have in its own state.
keyed_lines_in AS (
    SELECT
        l.* REPLACE (coalesce(l.order_date_key, -1) AS order_date_key),
        coalesce(c.customer_key, -1) AS customer_key,
        coalesce(p.product_key, -1) AS product_key,
        coalesce(s.store_key, -1) AS store_key,
        coalesce(k.promotion_key, -1) AS promotion_key,
        coalesce(lc.member_key, -1) AS channel_key,
        coalesce(lp.member_key, -1) AS payment_method_key,
        coalesce(ls.member_key, -1) AS order_status_key
    FROM lines_in l
    LEFT JOIN (
        SELECT state, customer_id, customer_key FROM customer_versions WHERE state = 'snapshot'
        UNION ALL
        SELECT 'current', customer_id, customer_key FROM customer_versions WHERE is_current
    ) c ON c.state = l.state AND c.customer_id = l.customer_id
    LEFT JOIN (
        SELECT state, product_id, product_key FROM product_versions WHERE state = 'snapshot'
        UNION ALL
        SELECT 'current', product_id, product_key FROM product_versions WHERE is_current
    ) p ON p.state = l.state AND p.product_id = l.product_id
    LEFT JOIN (
        SELECT state, store_id, store_key FROM store_versions WHERE state = 'snapshot'
        UNION ALL
        SELECT 'current', store_id, store_key FROM store_versions WHERE is_current
    ) s ON s.state = l.state AND s.store_id = l.store_id
    LEFT JOIN promotion_keys k ON k.promotion_id = l.promotion_id
    LEFT JOIN labels lc ON lc.dimension_name = 'channel' AND lc.member_name = l.channel
    LEFT JOIN labels lp
        ON lp.dimension_name = 'payment_method' AND lp.member_name = l.payment_method
    LEFT JOIN labels ls ON ls.dimension_name = 'order_status' AND ls.member_name = l.order_status
),
first_fact AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY order_item_id) AS sales_key, *
    FROM keyed_lines_in WHERE state = 'snapshot'
),
reloaded_fact AS (
    SELECT f.sales_key, c.*
    FROM first_fact f
    JOIN (SELECT DISTINCT * FROM keyed_lines_in WHERE state = 'current') c
        ON c.order_item_id = f.order_item_id AND c.watched IS DISTINCT FROM f.watched
),
merged_fact AS (
    SELECT *, 'kept' AS merge_action FROM first_fact ANTI JOIN reloaded_fact USING (sales_key)
    UNION ALL
    SELECT *, 'updated' FROM reloaded_fact
    UNION ALL
    SELECT (SELECT count(*) FROM first_fact) + row_number() OVER (ORDER BY order_item_id), *,
        'inserted'
    FROM keyed_lines_in ANTI JOIN first_fact USING (order_item_id)
),
failed_lines AS (
    SELECT order_item_id, order_id, unnest(list_filter([
        CASE WHEN count(*) OVER (PARTITION BY order_item_id) > 1
            THEN 'DQ_FACT_DUPLICATED_ORDER_ITEM' END,
        CASE WHEN customer_key = -1 THEN 'DQ_FACT_UNKNOWN_CUSTOMER' END,
        CASE WHEN product_key = -1 THEN 'DQ_FACT_UNKNOWN_PRODUCT' END,
        CASE WHEN quantity <= 0 THEN 'DQ_NEGATIVE_QUANTITY' END,
        CASE WHEN net < 0 THEN 'DQ_NEGATIVE_NET_AMOUNT' END,
        CASE WHEN granted > gross THEN 'DQ_DISCOUNT_GREATER_THAN_GROSS' END
    ], lambda rule: rule IS NOT NULL)) AS rule_name
    FROM first_fact
),

-- Every source row with its id, for statements that treat all tables alike.
source_names AS (
    SELECT unnest(['customers', 'products', 'stores', 'promotions', 'orders', 'order_items'])
        AS table_name
),
source_rows (prefix, table_name, id, content) AS (
    SELECT 'src', 'customers', customer_id, to_json(t) FROM src_customers t
    UNION ALL SELECT 'src', 'products', product_id, to_json(t) FROM src_products t
    UNION ALL SELECT 'src', 'stores', store_id, to_json(t) FROM src_stores t
    UNION ALL SELECT 'src', 'promotions', promotion_id, to_json(t) FROM src_promotions t
    UNION ALL SELECT 'src', 'orders', order_id, to_json(t) FROM src_orders t
    UNION ALL SELECT 'src', 'order_items', order_item_id, to_json(t) FROM src_order_items t
    UNION ALL SELECT 'chg', 'customers', customer_id, to_json(t) FROM chg_customers t
    UNION ALL SELECT 'chg', 'products', product_id, to_json(t) FROM chg_products t
    UNION ALL SELECT 'chg', 'stores', store_id, to_json(t) FROM chg_stores t
    UNION ALL SELECT 'chg', 'promotions', promotion_id, to_json(t) FROM chg_promotions t
    UNION ALL SELECT 'chg', 'orders', order_id, to_json(t) FROM chg_orders t
    UNION ALL SELECT 'chg', 'order_items', order_item_id, to_json(t) FROM chg_order_items t
)
