SELECT
    customer_key, seller_key, product_key, date_key AS order_date_key, order_id,
        order_item_id::VARCHAR AS order_item_id,
    price, freight_value, review_score, payment_type, total_payment_value, payment_count, max_installments,
    is_delivered, status_date_mismatch, delivery_days, is_late_delivery,
    estimate_accuracy_days, estimate_accuracy_bucket, bucket_sort_order
FROM sold_items
