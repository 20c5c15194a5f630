SELECT
    year,
    nullif(sum(is_delivered), 0)::BIGINT AS total_delivered,
    nullif(sum(is_late_delivery), 0) / nullif(sum(is_delivered), 0) AS late_delivery_rate,
    1 - coalesce(late_delivery_rate, 0) AS on_time_delivery_rate
FROM sold_items
GROUP BY year
