SELECT *, (SELECT passed FROM quality_gate) AS gate_passed
FROM (
    SELECT * FROM derived_table_sizes
    UNION ALL SELECT 'bronze', 'orders', count(*) FROM raw_orders
    UNION ALL SELECT 'bronze', 'order_items', count(*) FROM raw_order_items
    UNION ALL SELECT 'bronze', 'payments', count(*) FROM raw_payments
    UNION ALL SELECT 'bronze', 'reviews', count(*) FROM raw_reviews
    UNION ALL SELECT 'bronze', 'customers', count(*) FROM raw_customers
    UNION ALL SELECT 'bronze', 'sellers', count(*) FROM raw_sellers
    UNION ALL SELECT 'bronze', 'products', count(*) FROM raw_products
    UNION ALL SELECT 'bronze', 'category_translation', count(*) FROM raw_category_translation
    UNION ALL SELECT 'bronze', 'geolocation', count(*) FROM raw_geolocation
)
