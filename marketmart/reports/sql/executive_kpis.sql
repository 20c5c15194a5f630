SELECT
    sum(price)::DECIMAL(28, 2) AS total_revenue,
    nullif(count(DISTINCT order_id), 0) AS total_orders,
    nullif(count(DISTINCT customer_id), 0) AS total_customers,
    total_revenue / total_orders AS average_order_value,
    avg(delivery_days) AS average_delivery_days,
    nullif(sum(is_late_delivery), 0) / nullif(sum(is_delivered), 0) AS late_delivery_rate,
    1 - coalesce(late_delivery_rate, 0) AS on_time_delivery_rate,
    sum(freight_value) / nullif(coalesce(sum(price), 0) + sum(freight_value), 0) AS freight_ratio,
    avg(review_score) AS average_review_score
FROM sold_items
