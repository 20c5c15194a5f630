-- The fact rows with every column of their dimensions and their Silver order.
SELECT *
FROM silver_order_items
JOIN silver_orders USING (order_id)
JOIN order_delivery_features USING (order_id)
JOIN calendar_dates ON date = order_purchase_timestamp::DATE
JOIN gold_dim_customer USING (customer_id)
JOIN gold_dim_seller USING (seller_id)
JOIN gold_dim_product USING (product_id)
LEFT JOIN order_latest_review USING (order_id)
LEFT JOIN order_payment_summary USING (order_id)
