"""The shop queries in DuckDB SQL, written for clarity rather than speed."""

_PARSED_CREATED_AT = r"""CASE WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    AND created_at NOT LIKE '0000%' THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') END"""

_CLEANING_CTES = rf"""
WITH customer_versions AS (
    SELECT * FROM (SELECT * REPLACE ({_PARSED_CREATED_AT} AS created_at) FROM raw_customers)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC NULLS FIRST, line_no DESC) = 1
), timed_orders AS (
    SELECT * REPLACE ({_PARSED_CREATED_AT} AS created_at) FROM raw_orders
), order_versions AS (
    SELECT * FROM timed_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC NULLS FIRST, line_no DESC) = 1
), product_versions AS (
    SELECT * FROM raw_products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_no) = 1
), item_versions AS (
    SELECT * FROM raw_order_items QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY line_no) = 1
), clean_customers AS (
    SELECT customer_id,
        CASE WHEN regexp_full_match(email, '[\pL\pN_.-]+@[\pL\pN_.-]+\.[\pL\pN_]+') THEN email END AS email,
        country, created_at
    FROM customer_versions WHERE customer_id IS NOT NULL
), clean_orders AS (
    SELECT order_id, customer_id,
        CASE WHEN lower(order_status) IN ('completed', 'pending', 'cancelled', 'returned')
            THEN lower(order_status) ELSE 'unknown' END AS order_status,
        created_at
    FROM order_versions WHERE order_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM raw_customers)
), clean_products AS (
    SELECT product_id, product_name, category,
        CASE WHEN price >= 0 AND price::VARCHAR NOT LIKE '%nan' THEN price END AS price
    FROM product_versions WHERE product_id IS NOT NULL
), clean_items AS (
    SELECT order_item_id, order_id, product_id,
        CASE WHEN quantity >= 0 AND quantity::VARCHAR NOT LIKE '%nan' THEN quantity END AS quantity
    FROM item_versions
    WHERE order_item_id IS NOT NULL AND order_id IN (SELECT order_id FROM raw_orders)
        AND product_id IN (SELECT product_id FROM raw_products)
), lines AS (
    SELECT o.order_id, i.order_item_id, o.customer_id, c.email, c.country, o.created_at AS order_created_at,
        i.product_id, p.product_name, p.category, i.quantity, p.price, i.quantity * p.price AS revenue
    FROM clean_orders o
    JOIN clean_customers c ON c.customer_id = o.customer_id
    LEFT JOIN clean_items i ON i.order_id = o.order_id
    LEFT JOIN clean_products p ON p.product_id = i.product_id
    WHERE o.order_status = 'completed'
)
"""

CLEAN_CUSTOMERS = f"{_CLEANING_CTES} SELECT * FROM clean_customers"
CLEAN_ORDERS = f"{_CLEANING_CTES} SELECT * FROM clean_orders"
CLEAN_PRODUCTS = f"{_CLEANING_CTES} SELECT * FROM clean_products"
CLEAN_ORDER_ITEMS = f"{_CLEANING_CTES} SELECT * FROM clean_items"
ORDER_LINES = f"{_CLEANING_CTES} SELECT * EXCLUDE (email, category) FROM lines"

CUSTOMERS_WITH_VERSIONS = f"""{_CLEANING_CTES}
SELECT * FROM clean_customers
JOIN (SELECT customer_id, count(*) AS versions FROM raw_customers GROUP BY ALL) USING (customer_id)
"""

CUSTOMER_ORDER_SUMMARY = f"""{_CLEANING_CTES}
SELECT customer_id, email, country, count(DISTINCT order_id) AS total_orders,
    coalesce(sum(quantity), 0) AS total_items, coalesce(sum(revenue), 0) AS total_spent,
    min(order_created_at) AS first_order_date, max(order_created_at) AS last_order_date,
    date_diff('second', min(order_created_at), max(order_created_at)) // 86400 AS customer_lifetime_days
FROM lines WHERE email IS NOT NULL AND country IS NOT NULL GROUP BY ALL
"""

PRODUCT_SALES_SUMMARY = f"""{_CLEANING_CTES}
SELECT product_id, product_name,
    coalesce(sum(quantity), 0) AS total_quantity_sold, coalesce(sum(revenue), 0) AS total_revenue
FROM lines WHERE product_name IS NOT NULL GROUP BY ALL
"""

DAILY_ORDERS_SUMMARY = f"""{_CLEANING_CTES}
SELECT order_created_at::DATE AS order_date, count(DISTINCT order_id) AS total_orders,
    coalesce(sum(quantity), 0) AS total_products, coalesce(sum(revenue), 0) AS total_revenue
FROM lines WHERE order_created_at IS NOT NULL AND order_item_id IS NOT NULL GROUP BY ALL
"""

CUSTOMER_VALUE_RANKING = f"""
SELECT customer_id, row_number() OVER (ORDER BY round(total_spent, 4) DESC, customer_id) AS place,
    total_orders, total_spent
FROM ({CUSTOMER_ORDER_SUMMARY})
"""

CATEGORY_SALES = f"""{_CLEANING_CTES}
SELECT category, count(DISTINCT product_id) AS products_sold, count(DISTINCT order_id) AS total_orders,
    coalesce(sum(quantity), 0) AS total_quantity, coalesce(sum(revenue), 0) AS total_revenue
FROM lines WHERE order_item_id IS NOT NULL GROUP BY ALL
"""

COUNTRY_SALES = f"""{_CLEANING_CTES}
SELECT c.country, count(DISTINCT c.customer_id) AS customers, count(DISTINCT l.customer_id) AS buyers,
    count(DISTINCT order_id) AS total_orders, coalesce(sum(revenue), 0) AS total_revenue
FROM clean_customers c LEFT JOIN lines l ON l.customer_id = c.customer_id GROUP BY ALL
"""

PERIOD_ORDERS_SUMMARY = f"""
WITH days AS ({DAILY_ORDERS_SUMMARY}), periods AS (
    SELECT 'month' AS grain, date_trunc('month', order_date) AS first_day, * FROM days
    UNION ALL SELECT 'season', date_trunc('quarter', order_date + INTERVAL 1 MONTH) - INTERVAL 1 MONTH, * FROM days
    UNION ALL SELECT 'year', date_trunc('year', order_date), * FROM days
)
SELECT grain, first_day::DATE AS period_start, sum(total_orders)::BIGINT AS total_orders,
    sum(total_products) AS total_products, sum(total_revenue) AS total_revenue
FROM periods GROUP BY ALL
"""

ORDER_STATUS_SHARES = f"""{_CLEANING_CTES}
SELECT *, n / sum(n) OVER (PARTITION BY order_date) AS share
FROM (SELECT created_at::DATE AS order_date, order_status, count(*) AS n FROM clean_orders GROUP BY ALL)
"""

CUSTOMER_SIGNUPS = f"""{_CLEANING_CTES}
SELECT created_at::DATE AS signup_date, count(*) AS customers,
    count(*) FILTER (customer_id IN (SELECT customer_id FROM lines)) AS buyers
FROM clean_customers GROUP BY 1
"""

CUSTOMER_RETENTION = f"""{_CLEANING_CTES},
purchases AS (
    SELECT customer_id, date_trunc('month', created_at)::DATE AS bought_in,
        min(bought_in) OVER (PARTITION BY customer_id) AS cohort_month,
        max(bought_in) OVER (PARTITION BY customer_id) AS last_month
    FROM clean_orders WHERE order_status = 'completed' AND created_at IS NOT NULL
), cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_customers FROM purchases GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, bought_in)::INT AS months_since, cohort_customers,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_customers AS retention,
    count(DISTINCT customer_id) FILTER (bought_in = last_month) AS last_seen_customers
FROM purchases JOIN cohorts USING (cohort_month) GROUP BY 1, 2, 3
"""

ORDER_QUALITY_REPORT = f"""{_CLEANING_CTES},
keyed_orders AS (SELECT * FROM order_versions WHERE order_id IS NOT NULL AND customer_id IS NOT NULL),
keyed_items AS (
    SELECT * FROM item_versions WHERE order_item_id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL
), ordered_items AS (SELECT * FROM keyed_items SEMI JOIN raw_orders USING (order_id))
SELECT 'customers' AS table_name, 'rows_in' AS rule, count(*) AS n FROM raw_customers
UNION ALL SELECT 'customers', 'duplicate_key', count(*) FROM raw_customers ANTI JOIN customer_versions USING (line_no)
UNION ALL SELECT 'customers', 'missing_id', count(*) FROM customer_versions WHERE customer_id IS NULL
UNION ALL SELECT 'customers', 'invalid_email', count(v.email) - count(c.email)
    FROM customer_versions v JOIN clean_customers c USING (customer_id)
UNION ALL SELECT 'customers', 'missing_email', count(*) FROM clean_customers WHERE email IS NULL
UNION ALL SELECT 'customers', 'invalid_date', count(*) FROM clean_customers WHERE created_at IS NULL
UNION ALL SELECT 'customers', 'rows_out', count(*) FROM clean_customers
UNION ALL SELECT 'orders', 'rows_in', count(*) FROM raw_orders
UNION ALL SELECT 'orders', 'duplicate_key', count(*) FROM raw_orders ANTI JOIN order_versions USING (line_no)
UNION ALL SELECT 'orders', 'missing_id', count(*) FROM order_versions ANTI JOIN keyed_orders USING (line_no)
UNION ALL SELECT 'orders', 'orphan_customer', count(*) FROM keyed_orders ANTI JOIN raw_customers USING (customer_id)
UNION ALL SELECT 'orders', 'invalid_date', count(*) FROM clean_orders WHERE created_at IS NULL
UNION ALL SELECT 'orders', 'invalid_status', count(*) FROM clean_orders WHERE order_status = 'unknown'
UNION ALL SELECT 'orders', 'rows_out', count(*) FROM clean_orders
UNION ALL SELECT 'products', 'rows_in', count(*) FROM raw_products
UNION ALL SELECT 'products', 'duplicate_key', count(*) FROM raw_products ANTI JOIN product_versions USING (line_no)
UNION ALL SELECT 'products', 'missing_id', count(*) FROM product_versions WHERE product_id IS NULL
UNION ALL SELECT 'products', 'negative_price', count(product_id) FROM product_versions WHERE price < 0
UNION ALL SELECT 'products', 'rows_out', count(*) FROM clean_products
UNION ALL SELECT 'order_items', 'rows_in', count(*) FROM raw_order_items
UNION ALL SELECT 'order_items', 'duplicate_key', count(*) FROM raw_order_items ANTI JOIN item_versions USING (line_no)
UNION ALL SELECT 'order_items', 'missing_id', count(*) FROM item_versions ANTI JOIN keyed_items USING (line_no)
UNION ALL SELECT 'order_items', 'orphan_order', count(*) FROM keyed_items ANTI JOIN raw_orders USING (order_id)
UNION ALL SELECT 'order_items', 'orphan_product', count(*) FROM ordered_items ANTI JOIN raw_products USING (product_id)
UNION ALL SELECT 'order_items', 'negative_quantity', count(*)
    FROM item_versions SEMI JOIN clean_items USING (order_item_id) WHERE quantity < 0
UNION ALL SELECT 'order_items', 'rows_out', count(*) FROM clean_items
"""

ORPHAN_ROWS = """
SELECT 'raw_orders' AS child_table, line_no, 'customer_id' AS key_column, customer_id AS missing_id
FROM raw_orders ANTI JOIN raw_customers USING (customer_id) WHERE customer_id IS NOT NULL
UNION ALL SELECT 'raw_order_items', line_no, 'order_id', order_id
FROM raw_order_items ANTI JOIN raw_orders USING (order_id) WHERE order_id IS NOT NULL
UNION ALL SELECT 'raw_order_items', line_no, 'product_id', product_id
FROM raw_order_items ANTI JOIN raw_products USING (product_id) WHERE product_id IS NOT NULL
"""

MERGED_ORDER_VERSIONS = f"""{_CLEANING_CTES},
held AS (
    SELECT * FROM timed_orders WHERE loaded_on < DATE '2024-10-01'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC NULLS FIRST, line_no DESC) = 1
)
SELECT v.order_id, v.line_no, v.customer_id, v.order_status, v.created_at,
    CASE WHEN held.line_no IS NULL THEN 'inserted' WHEN held.line_no = v.line_no THEN 'kept' ELSE 'updated' END
        AS outcome
FROM order_versions v LEFT JOIN held ON held.order_id = v.order_id WHERE v.order_id IS NOT NULL
"""

LOADED_TABLES = {
    "customers": CLEAN_CUSTOMERS,
    "orders": CLEAN_ORDERS,
    "products": CLEAN_PRODUCTS,
    "order_items": CLEAN_ORDER_ITEMS,
    "customer_orders": CUSTOMER_ORDER_SUMMARY,
    "product_sales": PRODUCT_SALES_SUMMARY,
    "daily_orders": DAILY_ORDERS_SUMMARY,
}

ROWS_LOADED = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})"
    for name, sql in LOADED_TABLES.items()
)
