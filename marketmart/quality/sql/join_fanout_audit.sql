WITH with_orders AS (SELECT * FROM silver_order_items JOIN silver_orders USING (order_id)),
with_customers AS (SELECT * FROM with_orders JOIN silver_customers USING (customer_id)),
with_sellers AS (SELECT * FROM with_customers JOIN silver_sellers USING (seller_id)),
with_products AS (SELECT * FROM with_sellers JOIN silver_products USING (product_id)),
with_calendar AS (SELECT order_id FROM with_products JOIN calendar_dates ON date = order_purchase_timestamp::DATE),
with_reviews AS (SELECT order_id FROM with_calendar LEFT JOIN silver_reviews USING (order_id)),
steps (step, step_name, row_count) AS (
    SELECT 1, 'items', count(*) FROM silver_order_items
    UNION ALL SELECT 2, 'orders', count(*) FROM with_orders
    UNION ALL SELECT 3, 'customers', count(*) FROM with_customers
    UNION ALL SELECT 4, 'sellers', count(*) FROM with_sellers
    UNION ALL SELECT 5, 'products', count(*) FROM with_products
    UNION ALL SELECT 6, 'calendar', count(*) FROM with_calendar
    UNION ALL SELECT 7, 'reviews', count(*) FROM with_reviews
    UNION ALL SELECT 8, 'payments', count(*) FROM with_reviews LEFT JOIN silver_payments USING (order_id)
    UNION ALL SELECT 9, 'reduced', count(*) FROM sold_items
)
SELECT *, row_count - lag(row_count) OVER (ORDER BY step) AS row_change FROM steps
