WITH matches (child, parent, child_row, reference, parent_key) AS (
    SELECT 'order_items', 'orders', c.order_id, c.order_id, p.order_id
        FROM silver_order_items AS c FULL JOIN silver_orders AS p ON c.order_id = p.order_id
    UNION ALL SELECT 'payments', 'orders', c.order_id, c.order_id, p.order_id
        FROM silver_payments AS c FULL JOIN silver_orders AS p ON c.order_id = p.order_id
    UNION ALL SELECT 'reviews', 'orders', c.review_id, c.order_id, p.order_id
        FROM silver_reviews AS c FULL JOIN silver_orders AS p ON c.order_id = p.order_id
    UNION ALL SELECT 'orders', 'customers', c.order_id, c.customer_id, p.customer_id
        FROM silver_orders AS c FULL JOIN silver_customers AS p ON c.customer_id = p.customer_id
    UNION ALL SELECT 'order_items', 'sellers', c.order_id, c.seller_id, p.seller_id
        FROM silver_order_items AS c FULL JOIN silver_sellers AS p ON c.seller_id = p.seller_id
    UNION ALL SELECT 'order_items', 'products', c.order_id, c.product_id, p.product_id
        FROM silver_order_items AS c FULL JOIN silver_products AS p ON c.product_id = p.product_id
    UNION ALL SELECT 'products', 'category_translation', c.product_id, c.product_category_name, p.product_category_name
        FROM silver_products AS c FULL JOIN silver_category_translation AS p
            ON c.product_category_name = p.product_category_name
    UNION ALL SELECT 'customers', 'geolocation', c.customer_id, c.customer_zip_code_prefix,
        p.geolocation_zip_code_prefix
        FROM silver_customers AS c FULL JOIN silver_geolocation AS p
            ON c.customer_zip_code_prefix = p.geolocation_zip_code_prefix
    UNION ALL SELECT 'sellers', 'geolocation', c.seller_id, c.seller_zip_code_prefix, p.geolocation_zip_code_prefix
        FROM silver_sellers AS c FULL JOIN silver_geolocation AS p
            ON c.seller_zip_code_prefix = p.geolocation_zip_code_prefix
)
SELECT
    child, parent,
    count(child_row) AS child_rows,
    count(child_row) - count(reference) AS null_references,
    count(reference) FILTER (parent_key IS NULL) AS orphan_rows,
    count(DISTINCT reference) FILTER (parent_key IS NULL) AS missing_keys,
    count(*) - count(child_row) AS childless_parents
FROM matches
GROUP BY child, parent
