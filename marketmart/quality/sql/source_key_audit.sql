WITH keys AS (
    SELECT 'orders' AS table_name, count(*) AS copies, count(DISTINCT r) AS versions FROM raw_orders AS r
        GROUP BY order_id
    UNION ALL SELECT 'order_items', count(*), count(DISTINCT r) FROM raw_order_items AS r
        GROUP BY order_id, order_item_id
    UNION ALL SELECT 'payments', count(*), count(DISTINCT r) FROM raw_payments AS r
        GROUP BY order_id, payment_sequential
    UNION ALL SELECT 'reviews', count(*), count(DISTINCT r) FROM raw_reviews AS r GROUP BY review_id, order_id
    UNION ALL SELECT 'customers', count(*), count(DISTINCT r) FROM raw_customers AS r GROUP BY customer_id
    UNION ALL SELECT 'sellers', count(*), count(DISTINCT r) FROM raw_sellers AS r GROUP BY seller_id
    UNION ALL SELECT 'products', count(*), count(DISTINCT r) FROM raw_products AS r GROUP BY product_id
    UNION ALL SELECT 'category_translation', count(*), count(DISTINCT r) FROM raw_category_translation AS r
        GROUP BY product_category_name
    UNION ALL SELECT 'geolocation', count(*), count(DISTINCT r) FROM raw_geolocation AS r
        GROUP BY geolocation_zip_code_prefix
)
SELECT
    table_name,
    sum(copies)::BIGINT AS row_count,
    sum(versions)::BIGINT AS distinct_rows,
    count(*) AS distinct_keys,
    count(*) FILTER (copies > 1) AS repeated_keys,
    count(*) FILTER (versions > 1) AS conflicting_keys
FROM keys
GROUP BY table_name
