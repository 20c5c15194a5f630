WITH card_items AS (
    SELECT *,
        sum(price) OVER (PARTITION BY year, product_category, customer_state_name, seller_city) AS city_revenue
    FROM sold_items
    WHERE payment_type IN ('credit_card', 'debit_card')
), marked AS (
    SELECT *,
        city_revenue = max(city_revenue) OVER (PARTITION BY year, product_category, customer_state_name) AS in_top_city,
        coalesce(upper(seller_city[:1]) || lower(seller_city[2:]), '') AS city_label
    FROM card_items
)
SELECT
    year, product_category, customer_state_name,
    sum(price)::DECIMAL(28, 2) AS total_revenue,
    count(DISTINCT order_id) AS total_orders,
    total_revenue / total_orders AS average_order_value,
    count(*) AS total_items_sold,
    avg(price) AS average_item_price,
    if(count(DISTINCT [seller_city]) FILTER (in_top_city) = 1, min(city_label) FILTER (in_top_city), '')
        AS top_seller_city,
    (sum(price) FILTER (in_top_city))::DECIMAL(28, 2) AS top_seller_city_revenue,
    avg(delivery_days) AS average_delivery_days,
    avg(estimate_accuracy_days) AS avg_estimate_accuracy_days,
    nullif(count(delivery_days), 0) AS delivered_items,
    nullif(sum(is_delivered), 0)::BIGINT AS total_delivered,
    nullif(sum(is_late_delivery), 0) / nullif(sum(is_delivered), 0) AS late_delivery_rate,
    1 - coalesce(late_delivery_rate, 0) AS on_time_delivery_rate,
    sum(freight_value) / nullif(coalesce(sum(price), 0) + sum(freight_value), 0) AS freight_ratio,
    count(DISTINCT customer_id) AS total_customers,
    avg(review_score) AS average_review_score,
    nullif(count(review_score), 0) AS reviewed_items,
    nullif(count(review_score + delivery_days), 0) AS reviewed_and_delivered_items,
    reviewed_items / nullif(count(*) FILTER (review_score <> 0), 0) AS review_score_percentage
FROM marked
GROUP BY year, product_category, customer_state_name
