SELECT
    (row_number() OVER (ORDER BY sum(price) DESC NULLS LAST, product_category))::INT AS position,
    product_category,
    sum(price)::DECIMAL(28, 2) AS total_revenue,
    nullif(sum(is_late_delivery), 0) / nullif(sum(is_delivered), 0) AS late_delivery_rate
FROM sold_items
GROUP BY product_category
QUALIFY position <= 10
