SELECT
    seller_state, customer_state,
    avg(delivery_days) AS average_delivery_days,
    avg(estimate_accuracy_days) AS avg_estimate_accuracy_days,
    nullif(count(delivery_days), 0) AS delivered_items,
    nullif(sum(is_delivered), 0)::BIGINT AS total_delivered,
    nullif(sum(is_late_delivery), 0) / nullif(sum(is_delivered), 0) AS late_delivery_rate,
    1 - coalesce(late_delivery_rate, 0) AS on_time_delivery_rate,
    sum(freight_value) / nullif(coalesce(sum(price), 0) + sum(freight_value), 0) AS freight_ratio
FROM sold_items
GROUP BY seller_state, customer_state
