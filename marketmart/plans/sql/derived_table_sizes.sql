SELECT 'silver' AS layer, 'orders' AS table_name, count(*) AS row_count FROM silver_orders
UNION ALL SELECT 'silver', 'order_items', count(*) FROM silver_order_items
UNION ALL SELECT 'silver', 'payments', count(*) FROM silver_payments
UNION ALL SELECT 'silver', 'reviews', count(*) FROM silver_reviews
UNION ALL SELECT 'silver', 'customers', count(*) FROM silver_customers
UNION ALL SELECT 'silver', 'sellers', count(*) FROM silver_sellers
UNION ALL SELECT 'silver', 'products', count(*) FROM silver_products
UNION ALL SELECT 'silver', 'category_translation', count(*) FROM silver_category_translation
UNION ALL SELECT 'silver', 'geolocation', count(*) FROM silver_geolocation
UNION ALL SELECT 'gold', 'dim_date', count(*) FROM calendar_dates
UNION ALL SELECT 'gold', 'dim_location', count(*) FROM gold_dim_location
UNION ALL SELECT 'gold', 'dim_customer', count(*) FROM gold_dim_customer
UNION ALL SELECT 'gold', 'dim_seller', count(*) FROM gold_dim_seller
UNION ALL SELECT 'gold', 'dim_product', count(*) FROM gold_dim_product
UNION ALL SELECT 'gold', 'fact_order_items', count(*) FROM gold_fact_order_items
UNION ALL SELECT 'quality', 'quality_report', count(*) FROM quality_report
