SELECT
    product_category, product_id,
    count(*) AS total_items_sold,
    sum(price)::DECIMAL(28, 2) AS total_revenue,
    (rank() OVER (PARTITION BY product_category ORDER BY count(*) DESC))::INT AS sales_rank
FROM sold_items
GROUP BY product_category, product_id
QUALIFY sales_rank <= 3
