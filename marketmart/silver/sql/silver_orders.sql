SELECT *
FROM typed_orders
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY customer_id NULLS LAST, order_status NULLS LAST, order_purchase_timestamp NULLS LAST,
        order_approved_at NULLS LAST, order_delivered_carrier_date NULLS LAST,
        order_delivered_customer_date NULLS LAST, order_estimated_delivery_date NULLS LAST
) = 1
