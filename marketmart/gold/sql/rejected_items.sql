SELECT order_id, order_item_id, price,
    CASE
        WHEN orders.order_id IS NULL THEN 'missing_order'
        WHEN (customer_id IN (SELECT customer_id FROM raw_customers)) IS NOT TRUE THEN 'missing_customer'
        WHEN (seller_id IN (SELECT seller_id FROM raw_sellers)) IS NOT TRUE THEN 'missing_seller'
        WHEN (product_id IN (SELECT product_id FROM raw_products)) IS NOT TRUE THEN 'missing_product'
        WHEN (year(order_purchase_timestamp) BETWEEN 2016 AND 2018) IS NOT TRUE THEN 'outside_calendar'
    END AS reason
FROM silver_order_items LEFT JOIN silver_orders AS orders USING (order_id)
WHERE reason IS NOT NULL
