SELECT
    product_category,
    sum(price)::DECIMAL(28, 2) AS total_revenue,
    count(DISTINCT order_id) AS total_orders,
    count(*) AS total_items_sold,
    (rank() OVER (ORDER BY sum(price) DESC NULLS LAST))::INT AS revenue_rank,
    (rank() OVER (ORDER BY count(*) DESC))::INT AS volume_rank
FROM sold_items
GROUP BY product_category
