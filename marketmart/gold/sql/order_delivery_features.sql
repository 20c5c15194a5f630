WITH deliveries AS (
    SELECT *,
        order_delivered_customer_date AS delivered,
        order_estimated_delivery_date::DATE - delivered::DATE AS days_ahead,
        if(delivered IS NULL, NULL, 5 - len([bound FOR bound IN [-5, 0, 1, 6] IF days_ahead >= bound])) AS band
    FROM silver_orders
)
SELECT
    order_id,
    (delivered IS NOT NULL)::INT AS is_delivered,
    (order_status IS NOT DISTINCT FROM 'delivered' AND delivered IS NULL)::INT AS status_date_mismatch,
    (delivered::DATE - order_purchase_timestamp::DATE)::INT AS delivery_days,
    ((delivered > order_estimated_delivery_date) IS TRUE)::INT AS is_late_delivery,
    days_ahead::INT AS estimate_accuracy_days,
    ['Much earlier', 'Slightly earlier', 'Exactly on estimate', 'Slightly late', 'Much later'][band]
        AS estimate_accuracy_bucket,
    band::INT AS bucket_sort_order
FROM deliveries
