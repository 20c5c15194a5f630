SELECT
    grouping(year, product_category, customer_state)::INT AS totalled,
    year, product_category, customer_state,
    sum(price)::DECIMAL(28, 2) AS total_revenue,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_id) AS total_customers,
    count(*) AS total_items_sold,
    total_revenue / total_orders AS average_order_value,
    avg(price) AS average_item_price
FROM sold_items
GROUP BY CUBE (year, product_category, customer_state)
